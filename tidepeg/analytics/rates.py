"""Statistics of rate series. ``values`` has one row per series and date, as returned by ``get_rate_values``."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    explode,
    lag,
    last,
    lead,
    max_by,
    regr_slope,
    stddev_samp,
    struct,
    to_date,
    trunc,
    when,
)

from tidepeg.functions.numbers import correlation, varies
from tidepeg.functions.times import timestamp_literal
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.ordering import with_run_ids
from tidepeg.operators.series import (
    CORE_SERIES,
    FIRST_DAY,
    TEN_YEAR_YIELD,
    series_date_window,
    change,
    move,
    series_pivot_aggs,
    parse_observations,
)
from tidepeg.operators.spreads import CORE_SPREADS, add_spreads, compute_pair_spreads
from tidepeg.scratch import materialize


def compute_monthly_rollup(values: DataFrame) -> DataFrame:
    """Aggregate each series by month. ``change`` is month over month, and null if the previous month has no data."""
    month_window = Window.partitionBy("series_id").orderBy("month")
    has_previous_month = lag("month").over(month_window) == add_months("month", -1)
    return (
        values.groupBy("series_id", trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("observations"),
            avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            max_by("value", "date").alias("last_value"),
        )
        .withColumn(
            "change",
            when(
                has_previous_month,
                col("last_value") - lag("last_value").over(month_window),
            ),
        )
    )


def compute_rolling_volatility(values: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the sample standard deviation of each series' last ``window_size`` changes, or null if it has fewer."""
    rolling_window = series_date_window().rowsBetween(
        1 - window_size, Window.currentRow
    )
    volatility = when(
        count("change").over(rolling_window) == window_size,
        stddev_samp("change").over(rolling_window),
    )
    return values.withColumn("change", change()).withColumn("volatility", volatility)


def compute_benchmark_beta(
    values: DataFrame, benchmark: str = TEN_YEAR_YIELD, min_changes: int = 3
) -> DataFrame:
    """Compute each series' beta and correlation to the benchmark, using changes between their common dates."""
    is_benchmark = col("series_id") == benchmark
    benchmark_values = values.filter(is_benchmark).select(
        "date", col("value").alias("benchmark")
    )
    return (
        lookup_join(values.filter(~is_benchmark), benchmark_values, ["date"], "inner")
        .select("series_id", move("benchmark").alias("x"), move().alias("y"))
        .dropna(subset="x")
        .groupBy("series_id")
        .agg(
            count("*").alias("changes"),
            when(varies("x"), regr_slope("y", "x")).alias("beta"),
            correlation("x", "y").alias("correlation"),
        )
        .filter(col("changes") >= min_changes)
    )


def find_yield_curve_inversions(values: DataFrame, pairs: DataFrame) -> DataFrame:
    """Find runs of consecutive common dates on which a pair's long rate was below its short rate."""
    spreads = (
        compute_pair_spreads(pairs, materialize(values))
        .dropna(subset="spread")
        .withColumn("inverted", col("long_value") < col("short_value"))
        .withColumn(
            "is_latest",
            lead("date").over(Window.partitionBy("pair_id").orderBy("date")).isNull(),
        )
    )
    return (
        with_run_ids(spreads, ["pair_id"], "date", "inverted")
        .filter("inverted")
        .groupBy("pair_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("observations"),
            F.min("spread").alias("deepest_spread"),
            bool_or("is_latest").alias("ongoing"),
        )
        .drop("run")
    )


def vintages(
    observations: DataFrame,
    as_of_times: Sequence[datetime],
    series_ids: Sequence[str] = CORE_SERIES,
    spreads: Sequence[tuple[str, str]] = CORE_SPREADS,
) -> DataFrame:
    """Build a point-in-time panel of forward-filled rates and spreads for each ``as_of`` time from raw observations.

    Uses the latest fetch at or before ``as_of``, even if its value is null. Ties are broken by the largest value.
    """
    as_of = col("as_of")
    fetched_at = col("fetched_at")
    fill_window = Window.partitionBy("as_of", "series_id").orderBy("date")
    filled = (
        parse_observations(observations.filter(col("series_id").isin(*series_ids)))
        .withColumn(
            "as_of",
            explode(array_distinct(array(*map(timestamp_literal, as_of_times)))),
        )
        .filter((fetched_at <= as_of) & col("date").between(FIRST_DAY, to_date(as_of)))
        .groupBy("as_of", "series_id", "date")
        .agg(F.max(struct(fetched_at, "value"))["value"].alias("value"))
        .withColumn("value", last("value", ignorenulls=True).over(fill_window))
    )
    return add_spreads(
        filled.groupBy("as_of", "date").agg(*series_pivot_aggs(series_ids)), spreads
    )
