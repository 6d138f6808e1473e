"""Global row numbering, top-N per group and runs of consecutive rows."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    get,
    lag,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from tidepeg.scratch import materialize

# monotonically_increasing_id stores a row's index within its partition in the low 33 bits.
_INDEX_BITS = 33


def sort_with_salt(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Sort globally, salting ties with the source partition id to spread a skewed value across tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_cols, "_origin")
        .drop("_origin")
    )


def number_rows(df: DataFrame, order_cols: Sequence[str], output_col: str) -> DataFrame:
    """Number all rows from 1 in ascending order of ``order_cols``, without moving them to a single partition.

    The rows are range-partitioned, sorted and staged, which fixes the partition bounds and each row's local index. The
    row number is that index plus the size of all earlier partitions; only one count per partition is collected.
    """
    indexed = materialize(
        sort_with_salt(df, order_cols).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _INDEX_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offset = get(expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    local_index = col("_id").bitwiseAND(2**_INDEX_BITS - 1)
    return indexed.select(
        (partition_offset + local_index).alias(output_col), *df.columns
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so a large group is never shuffled in full to one task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def with_run_ids(
    df: DataFrame, keys: Sequence[str], order_col: str, state_col: str
) -> DataFrame:
    """Add a ``run`` id that numbers each key's runs of consecutive rows with the same state (gaps and islands).

    Intended for DataFrames with one row per key and day or hour, where the date range bounds the rows per key.
    """
    window = Window.partitionBy(*keys).orderBy(order_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = df.withColumn(
        "_switch", ~lag(state_col).over(window).eqNullSafe(col(state_col))
    )
    return flagged.withColumn("run", count_if("_switch").over(running_window)).drop(
        "_switch"
    )
