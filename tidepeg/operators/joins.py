"""Equi-joins and range joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tidepeg.functions.times import HOUR, MICROSECOND
from tidepeg.scratch import Staged

_BUCKETS_PER_PERIOD = 4
_ROWS_PER_SLICE = 500


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    narrow: bool = False,
) -> DataFrame:
    """Join on keys with matching names and types, ensuring adaptive execution can split skewed partitions.

    Spark splits a skewed join partition only if both sides come directly from a shuffle. A side that was just
    grouped by the key is already partitioned and skips the shuffle, which would leave a hot wallet's rows in one task.
    Adding a hash of the keys to the join condition gives each side its own shuffle. No join hint is used: Spark
    broadcasts a side only if its size is under the session's threshold.

    The hash sorts fast but does not compress. Set ``narrow`` to reduce it to one bit when it would dominate row size.
    """
    for key in keys:
        if facts.schema[key].dataType != dimension.schema[key].dataType:
            raise TypeError(f"Join key {key} must have the same type on both sides.")
    digest, on = (
        (F.hash(*keys) == 0, [*keys, "_digest"])
        if narrow
        else (xxhash64(*keys), ["_digest", *keys])
    )
    return (
        facts.withColumn("_digest", digest)
        .join(dimension.withColumn("_digest", digest), on, how)
        .drop("_digest")
    )


def pair_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where small inputs can produce a very large output.

    Right rows are salted in proportion to their key's row count, and left rows are replicated for every salt. The hot
    keys are staged first; otherwise Spark would shuffle both sides to join them before seeing how few there are.
    """
    salt_counts = right.groupBy(*keys).agg(
        ceil(count("*") / _ROWS_PER_SLICE).alias("_slices")
    )
    staged_hot_keys = Staged(salt_counts.filter("_slices > 1"))
    if not staged_hot_keys.rows:
        staged_hot_keys.discard()
        return lookup_join(left, right, keys, "inner")
    hot_keys = staged_hot_keys.frame
    num_salts = coalesce("_slices", lit(1))
    salted = lookup_join(right, hot_keys, keys).withColumn(
        "_slice", pmod(xxhash64(*right.columns), num_salts)
    )
    replicated = lookup_join(left, hot_keys, keys).withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    return lookup_join(
        replicated.drop("_slices"), salted.drop("_slices"), [*keys, "_slice"], "inner"
    ).drop("_slice")


def period_span_agg(start: Column, end: Column) -> Column:
    """Return an aggregate of the periods' ``earliest`` start, ``latest`` end and ``mean_length``, in microseconds."""
    start_us, end_us = (
        when(start <= end, unix_micros(bound)) for bound in (start, end)
    )
    return struct(
        F.min(start_us).alias("earliest"),
        F.max(end_us).alias("latest"),
        avg(end_us - start_us).alias("mean_length"),
    )


def period_join(
    facts: DataFrame,
    periods: DataFrame,
    event_time: Column,
    start: Column,
    end: Column,
    keys: Sequence[str] = (),
    span: Row | None = None,
) -> DataFrame:
    """Join each fact to every period that has the same keys and contains its event time, inclusive of both bounds.

    Each period is exploded into the time buckets it overlaps, which turns the range join into an equi-join. The
    bucket width scales with the mean period length, so periods average at most six rows even if some are very long.
    Facts outside the overall ``span`` are filtered at the scan. If ``span`` is not provided, it is computed with
    ``period_span_agg``.
    """
    periods = periods.filter(start <= end)
    start_us = unix_micros(start)
    end_us = unix_micros(end)
    earliest, latest, mean_length = (
        span or periods.agg(period_span_agg(start, end)).first()[0]
    )
    width = max(HOUR // MICROSECOND, (mean_length or 0) / _BUCKETS_PER_PERIOD)
    in_span = facts.filter(
        event_time.between(
            timestamp_micros(lit(earliest)), timestamp_micros(lit(latest))
        )
    )
    return (
        lookup_join(
            in_span.withColumn("_bucket", floor(unix_micros(event_time) / width)),
            periods.withColumn(
                "_bucket",
                explode(sequence(floor(start_us / width), floor(end_us / width))),
            ),
            [*keys, "_bucket"],
            "inner",
        )
        .filter(event_time.between(start, end))
        .drop("_bucket")
    )
