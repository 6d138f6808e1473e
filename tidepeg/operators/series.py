"""Cleaning, forward filling and alignment of rate series.

Raw observations are aggregated to one row per series and day before any window function runs. Window partition size
is therefore bounded by the number of calendar days, regardless of the raw row count.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from tidepeg.functions.parsing import parse_double, parse_iso_date

# The core series (ten-year yield, two-year yield and policy rate) and their load start date.
CORE_SERIES = ("DGS10", "DGS2", "FEDFUNDS")
TEN_YEAR_YIELD = "DGS10"
FIRST_DAY = date(1968, 1, 1)


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date."""
    return Window.partitionBy("series_id").orderBy("date")


def change(column: str = "value") -> Column:
    """Return the column's difference from the previous row in the same series."""
    return col(column) - lag(column).over(series_date_window())


def move(column: str = "value") -> Column:
    """Return the change rounded to six decimal places, so floating-point error does not affect comparisons."""
    return F.round(change(column), 6)


def create_series_ids_df(spark: SparkSession, series_ids: Sequence[str]) -> DataFrame:
    """Create a DataFrame with a single ``series_id`` column from the given IDs."""
    return spark.range(1).select(
        explode(lit(list(series_ids)).cast("array<string>")).alias("series_id")
    )


def get_raw_series(
    observations: DataFrame, series_id: str, start: date, end: date
) -> DataFrame:
    """Return one series' raw observations in an inclusive date range, comparing dates as strings."""
    predicate = (col("series_id") == series_id) & col("date").between(
        start.isoformat(), end.isoformat()
    )
    return observations.filter(predicate).select("series_id", "date", "value")


def parse_observations(observations: DataFrame) -> DataFrame:
    """Parse dates and values, dropping rows with an invalid date. ``reported`` flags non-null raw values."""
    return observations.withColumns(
        {
            "date": parse_iso_date(col("date")),
            "value": parse_double(col("value")),
            "reported": col("value").isNotNull(),
        }
    ).filter(col("date").isNotNull())


def get_invalid_date_rows(observations: DataFrame) -> DataFrame:
    """Return the raw rows that ``parse_observations`` drops for having an invalid date."""
    return observations.filter(parse_iso_date(col("date")).isNull())


def clean_observations(observations: DataFrame) -> DataFrame:
    """Deduplicate by series and date, keeping the maximum value, or null if no value is valid.

    Series whose raw values are all null (not even a holiday marker) are treated as missing and dropped.
    """
    return (
        parse_observations(observations)
        .groupBy("series_id", "date")
        .agg(F.max("value").alias("value"), bool_or("reported").alias("reported"))
        .withColumn(
            "present", bool_or("reported").over(Window.partitionBy("series_id"))
        )
        .filter("present")
        .select("series_id", "date", "value")
    )


def get_rate_values(observations: DataFrame) -> DataFrame:
    """Return the maximum numeric value per series and date. Nulls are dropped rather than filled."""
    max_values = (
        parse_observations(observations)
        .groupBy("series_id", "date")
        .agg(F.max("value").alias("value"))
    )
    return max_values.filter(col("value").isNotNull())


def forward_fill(series: DataFrame) -> DataFrame:
    """Forward-fill nulls within each series and flag those rows as ``filled``. Leading nulls remain null."""
    last_value = last("value", ignorenulls=True).over(
        series_date_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return series.withColumn("_latest", last_value).select(
        "series_id",
        "date",
        col("_latest").alias("value"),
        (col("value").isNull() & col("_latest").isNotNull()).alias("filled"),
    )


def series_pivot_aggs(series_ids: Sequence[str]) -> list[Column]:
    """Build aggregates that pivot ``value`` into one column per series, named by its lowercase ID."""
    return [
        F.max(when(col("series_id") == series_id, col("value"))).alias(
            series_id.lower()
        )
        for series_id in series_ids
    ]


def align_series(series: DataFrame, series_ids: Sequence[str]) -> DataFrame:
    """Pivot the given series to wide format, with one row per observed date and one column per series.

    Equivalent to a full outer join of all the series on date, but needs only one shuffle. Monthly series remain null
    between their observation dates.
    """
    return (
        series.filter(col("series_id").isin(*series_ids))
        .groupBy("date")
        .agg(*series_pivot_aggs(series_ids))
    )


def resample_daily(series: DataFrame) -> DataFrame:
    """Resample each series to daily frequency, forward-filling between its first and last observations."""
    valid_until = coalesce(date_sub(lead("date").over(series_date_window()), 1), "date")
    return (
        series.withColumn("valid_until", valid_until)
        .withColumn("day", explode(sequence("date", "valid_until")))
        .select(
            "series_id",
            "day",
            "value",
            col("date").alias("observed_on"),
            datediff("day", "date").alias("age_days"),
        )
    )


def compute_series_coverage(
    observations: DataFrame, requested_series: DataFrame, start: date, end: date
) -> DataFrame:
    """Return row and date counts, last date and a ``missing`` flag per requested ``series_id`` in the date range."""
    coverage = (
        parse_observations(observations)
        .filter(col("date").between(start, end))
        .groupBy("series_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("date").alias("dates"),
            F.max("date").alias("last_date"),
            (~bool_or("reported")).alias("missing"),
        )
    )
    return (
        requested_series.distinct()
        .join(coverage, "series_id", "left")
        .fillna({"row_count": 0, "dates": 0, "missing": True})
    )
