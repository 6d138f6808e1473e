"""Segment rate series into easing, steady and tightening regimes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    first,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tidepeg.models.training import fit_centroids
from tidepeg.operators.ordering import with_run_ids
from tidepeg.operators.series import series_date_window, change
from tidepeg.scratch import materialize

_CELL_SIZE = 0.01
_DEFAULT_TREND_THRESHOLD = 0.5


def with_trend(rates: DataFrame, half_window: int) -> DataFrame:
    """Add ``trend``, the directional strength (-1 to 1) of changes within ``half_window`` observations of each row.

    The rolling mean change is divided by the larger of the rolling and series-wide mean absolute change, so a single
    tick in a flat period is not a trend. The result is scale-invariant, which lets all series share one model.
    """
    rolling_window = series_date_window().rowsBetween(1 - half_window, half_window)
    abs_change = F.abs("change")
    scale = greatest(
        avg(abs_change).over(rolling_window),
        avg(abs_change).over(Window.partitionBy("series_id")),
    )
    trend = coalesce(try_divide(avg("change").over(rolling_window), scale), lit(0.0))
    return rates.withColumn("change", change()).withColumn("trend", trend)


def detect_regimes(rates: DataFrame, half_window: int = 10) -> DataFrame:
    """Split each series into consecutive ``easing``, ``steady`` or ``tightening`` periods covering all observations.

    The trend threshold is learned by k-means (k=2) over all series. Periods shorter than ``half_window``
    observations are merged into a neighbour. The centred window looks ahead, so the result is for historical
    analysis and is not a predictive signal.
    """
    trends = materialize(with_trend(rates, half_window))
    centroids = [
        centroid[0]
        for centroid in fit_centroids(trends, [F.abs("trend")], 2, _CELL_SIZE)
    ]
    threshold = sum(centroids) / 2 if len(centroids) == 2 else _DEFAULT_TREND_THRESHOLD
    trend = col("trend")
    regime = (
        when(trend > threshold, "tightening")
        .when(trend < -threshold, "easing")
        .otherwise("steady")
    )
    periods = _merge_regime_periods(
        trends.select(
            "series_id",
            regime.alias("regime"),
            col("date").alias("start_date"),
            col("date").alias("end_date"),
            lit(1).alias("observations"),
            col("value").alias("start_value"),
            col("value").alias("end_value"),
        )
    )
    series_window = Window.partitionBy("series_id").orderBy("start_date")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sustained_regime = when(col("observations") >= half_window, col("regime"))
    smoothed_regime = coalesce(
        last(sustained_regime, ignorenulls=True).over(series_window),
        first(sustained_regime, ignorenulls=True).over(unbounded_window),
        F.max(struct("observations", "regime")).over(unbounded_window)["regime"],
    )
    return _merge_regime_periods(periods.withColumn("regime", smoothed_regime))


def _merge_regime_periods(periods: DataFrame) -> DataFrame:
    """Merge consecutive periods with the same regime and number them from 1 within each series."""
    return (
        with_run_ids(periods, ["series_id"], "start_date", "regime")
        .groupBy("series_id", col("run").cast("int").alias("period_no"), "regime")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum("observations").alias("observations"),
            min_by("start_value", "start_date").alias("start_value"),
            max_by("end_value", "end_date").alias("end_value"),
        )
    )
