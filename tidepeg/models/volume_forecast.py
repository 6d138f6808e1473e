"""A one-hour-ahead forecast of every market's trading volume."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    exp,
    floor,
    greatest,
    hour,
    least,
    lit,
    log,
    sin,
    unix_seconds,
)

from tidepeg.functions.numbers import total
from tidepeg.functions.times import timestamp_literal
from tidepeg.models.training import PARAMETER_DECIMALS
from tidepeg.operators.bars import MARKET_KEY, get_latest_candles
from tidepeg.scratch import materialize

_LOOKBACK_HOURS = (3, 6, 24, 168)
_DAILY_HARMONICS = (1, 2)
_NUM_FEATURES = len(_LOOKBACK_HOURS) + 2 * len(_DAILY_HARMONICS) + 1
# L2 penalty: shrinks the correction as if this many additional examples had needed no correction.
_RIDGE_PENALTY = 30
# Range of log values whose exponential is a positive, finite double.
_LOG_RANGE = (-744.0, 709.0)


def _build_examples(candles: DataFrame) -> DataFrame:
    """Build one example for each traded hour that directly follows another.

    The target, ``step``, is the change in log volume. The features, ``signals``, use only data known beforehand.
    Volume features are relative to the previous hour, so one model works for markets of any size.
    """
    window = Window.partitionBy(*MARKET_KEY).orderBy("hour")
    prev_volume = F.max("volume").over(window.rangeBetween(-1, -1))
    deltas = [
        avg("level").over(window.rangeBetween(-hours, -1)) - log(prev_volume)
        for hours in _LOOKBACK_HOURS
    ]
    time_of_day = hour("date") * (2 * math.pi / 24)
    seasonality = [
        trig_fn(harmonic * time_of_day)
        for harmonic in _DAILY_HARMONICS
        for trig_fn in (sin, cos)
    ]
    features = array(*deltas, *seasonality, lit(1.0))
    return (
        get_latest_candles(candles)
        .filter(col("volume") > 0)
        .withColumns(
            {"hour": floor(unix_seconds("date") / 3600), "level": log("volume")}
        )
        .select(
            *MARKET_KEY,
            "date",
            "volume",
            prev_volume.alias("previous_volume"),
            features.alias("signals")
        )
        .dropna(subset="previous_volume")
        .withColumn("step", log("volume") - log("previous_volume"))
    )


def _fit_weights(moments: list[float]) -> list[float]:
    """Fit the feature weights from ``moments``, the flattened cross-product matrix ``[X'X | X'y]``.

    With no training examples, the forecast is the mean of the rolling log-volume averages. Ridge regression fits a
    correction to that prior, which has more influence as the number of examples grows.
    """
    cross_products = np.reshape(moments, (_NUM_FEATURES, _NUM_FEATURES + 1))
    xtx = cross_products[:, :-1]
    xty = cross_products[:, -1]
    prior_weights = (np.arange(_NUM_FEATURES) < len(_LOOKBACK_HOURS)) / len(
        _LOOKBACK_HOURS
    )
    correction = np.linalg.solve(
        xtx + _RIDGE_PENALTY * np.eye(_NUM_FEATURES), xty - xtx @ prior_weights
    )
    return (prior_weights + correction).round(PARAMETER_DECIMALS).tolist()


def forecast_volume(candles: DataFrame, test_from: datetime) -> DataFrame:
    """Train on the hours before ``test_from``, if any, and forecast each remaining hour from the preceding ones."""
    is_training = col("date") < timestamp_literal(test_from)
    features = [col("signals")[i] for i in range(_NUM_FEATURES)]
    examples = materialize(_build_examples(candles))
    moments = array(*[total(a * b) for a in features for b in [*features, col("step")]])
    weights = _fit_weights(examples.filter(is_training).agg(moments).first()[0])
    log_volume = log("previous_volume") + sum(
        x * weight for x, weight in zip(features, weights, strict=True)
    )
    forecast = exp(
        least(greatest(log_volume, lit(_LOG_RANGE[0])), lit(_LOG_RANGE[1]))
    ).alias("forecast")
    return examples.filter(~is_training).select(
        *MARKET_KEY, "date", "volume", "previous_volume", forecast
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error in log volume for the forecast and for a naive previous-hour baseline."""

    def log_mae(prediction_col: str) -> Column:
        return avg(F.abs(log(prediction_col) - log("volume")))

    return forecasts.agg(
        count("*").alias("hours"),
        log_mae("forecast").alias("forecast_error"),
        log_mae("previous_volume").alias("naive_error"),
    )
