"""As-of joins and forward fill for keys whose history is too large for one task."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    floor,
    last,
    max_by,
    struct,
    unix_micros,
    when,
)

from tidepeg.functions.times import DAY, MICROSECOND
from tidepeg.operators.joins import lookup_join


def forward_fill_by_key(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, block_size: int
) -> DataFrame:
    """Forward-fill nulls in ``value_col`` per key. ``order_col`` must be non-null and unique within each key.

    Each key's rows are split into blocks spanning ``block_size`` units of ``order_col`` and filled independently.
    Each block is seeded with the last non-null value from earlier blocks, using a window over just one row per block.
    """
    blocks = df.withColumn("_block", floor(col(order_col) / block_size))
    seed_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        blocks.groupBy(*keys, "_block")
        .agg(
            max_by(value_col, when(col(value_col).isNotNull(), col(order_col))).alias(
                value_col
            )
        )
        .withColumn(value_col, last(value_col, ignorenulls=True).over(seed_window))
        .filter(col(value_col).isNotNull())
    )
    fill_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(asc_nulls_first(order_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(value_col, last(value_col, ignorenulls=True).over(fill_window))
        .filter(col(order_col).isNotNull())
        .drop("_block")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["at_or_before", "after"],
) -> DataFrame:
    """Join each left row to the nearest right row in time with the same keys. Unmatched rows get nulls.

    ``direction`` sets whether to search backward or forward from the left timestamp. Ties between right rows are
    broken by their remaining columns, ascending. Both sides are deduplicated by key and timestamp, then sorted in
    daily blocks. This avoids skew from hot keys or timestamps and never generates candidate pairs.
    """
    payload_cols = [
        right_time,
        *[name for name in right.columns if name not in (*keys, right_time)],
    ]
    left_position = unix_micros(left_time)
    right_position = unix_micros(right_time)
    if direction == "after":
        # On a reversed time axis, the first row strictly after t is the last one at or before t plus one microsecond.
        left_position = -(left_position + 1)
        right_position = -right_position
    left_keyed = left.withColumn("_position", left_position)
    timeline = (
        right.select(
            *keys,
            right_position.alias("_position"),
            struct(*payload_cols).alias("_match")
        )
        .unionByName(left_keyed.select(*keys, "_position"), allowMissingColumns=True)
        .dropna(subset=[*keys, "_position"])
        .groupBy(*keys, "_position")
        .agg(F.min("_match").alias("_match"))
    )
    filled = forward_fill_by_key(
        timeline, keys, "_position", "_match", DAY // MICROSECOND
    )
    matches = filled.filter(col("_match").isNotNull())
    return lookup_join(left_keyed, matches, [*keys, "_position"]).select(
        *left.columns, "_match.*"
    )
