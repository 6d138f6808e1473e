"""Model training and scoring queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs, Warehouse
from tidepeg.models.anomalies import score_transfers
from tidepeg.models.rate_fits import compute_curve_factors, fit_mean_reversion
from tidepeg.models.regimes import detect_regimes
from tidepeg.models.segments import segment_addresses
from tidepeg.operators.series import get_rate_values
from tidepeg.plans.models import backtest_volume_forecast, suggest_address_types
from tidepeg.queries.fragments import RATE_VALUES_CTE

FORECAST_START = datetime(2024, 3, 1)


def address_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the service type of each active address and report recall on the holdout set."""
    inputs = Inputs(spark, data_dir)
    return suggest_address_types(
        inputs["token_transfers"], inputs["address_labels"], Warehouse.fresh(spark)
    )


def address_behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses into six segments by the frequency and volume of USDT sent and received."""
    return segment_addresses(Inputs(spark, data_dir)["token_transfers"])


def transfer_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each stablecoin transfer on how anomalous its amount, timing and counterparty are for the sender."""
    inputs = Inputs(spark, data_dir)
    return score_transfers(inputs["token_transfers"], inputs["address_labels"])


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-hour-ahead volume forecasts from March 2024 onward and report error against a naive baseline."""
    return backtest_volume_forecast(
        Inputs(spark, data_dir)["market_candles"],
        Warehouse.fresh(spark),
        FORECAST_START,
    )


def yield_curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three factors of each yield curve, typically level, slope and curvature."""
    return compute_curve_factors(
        get_rate_values(Inputs(spark, data_dir)["rate_observations"])
    )


def rate_regime_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each rate series into easing, steady and tightening regimes."""
    return detect_regimes(get_rate_values(Inputs(spark, data_dir)["rate_observations"]))


def rate_mean_reversion_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) mean-reversion model to each rate series and forecast its next value."""
    return fit_mean_reversion(
        get_rate_values(Inputs(spark, data_dir)["rate_observations"])
    )


RATE_MEAN_REVERSION_FIT_SQL = f"""
WITH {RATE_VALUES_CTE},
points AS (
    SELECT series_id, date, value AS y, lag(value) OVER (PARTITION BY series_id ORDER BY date) AS x FROM rates
    QUALIFY x IS NOT NULL),
fits AS (
    SELECT series_id, count(*) AS pairs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope
    FROM points GROUP BY series_id HAVING count(*) >= 10 AND min(x) < max(x))
SELECT f.*, sqrt(avg((y - intercept - slope * x) ^ 2)) AS rmse, intercept + slope * arg_max(y, date) AS forecast
FROM fits f JOIN points USING (series_id) GROUP BY 1, 2, 3, 4"""
