"""Fit models to all rate series or yield curves in parallel, using moments aggregated by Spark."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_samp,
    get,
    lag,
    left,
    length,
    lit,
    max_by,
    pandas_udf,
    posexplode,
    regr_intercept,
    regr_slope,
    sqrt,
    substring,
    when,
)

from tidepeg.functions.numbers import varies
from tidepeg.operators.series import series_date_window

# Yield curve maturities in years. Series ids have the form ``<curve>Y05``.
TENORS = (1, 2, 5, 10, 30)

# Floating-point error leaves a variance of about 1e-30 even when all changes are equal in decimal.
_VARIANCE_EPSILON = 1e-24


def fit_mean_reversion(rates: DataFrame, min_pairs: int = 10) -> DataFrame:
    """Fit an AR(1) model to each series by least squares and forecast the next value.

    RMSE is computed directly from the residuals to stay accurate for near-perfect fits. This needs no extra
    shuffle because the rows are already partitioned by series.
    """
    series_window = Window.partitionBy("series_id")
    intercept = col("intercept")
    slope = col("slope")
    return (
        rates.withColumn("previous", lag("value").over(series_date_window()))
        .dropna(subset="previous")
        .withColumns(
            {
                "intercept": regr_intercept("value", "previous").over(series_window),
                "slope": regr_slope("value", "previous").over(series_window),
            }
        )
        .groupBy("series_id", intercept, slope)
        .agg(
            count("*").alias("pairs"),
            varies("previous").alias("varies"),
            sqrt(avg((col("value") - intercept - slope * col("previous")) ** 2)).alias(
                "rmse"
            ),
            (intercept + slope * max_by("value", "date")).alias("forecast"),
        )
        .where((col("pairs") >= min_pairs) & col("varies"))
        .select("series_id", "pairs", intercept, slope, "rmse", "forecast")
    )


def compute_curve_covariances(
    rates: DataFrame, tenors: Sequence[int] = TENORS, min_steps: int = 10
) -> DataFrame:
    """Compute each curve's flattened sample ``covariance`` matrix of rate changes across tenors.

    Only dates with a value for every tenor are used.
    """
    suffixes = [f"Y{tenor:02d}" for tenor in tenors]
    suffix = substring("series_id", -3, 3)
    curve = left("series_id", length("series_id") - 3).alias("curve")
    curve_window = Window.partitionBy("curve").orderBy("date")
    return (
        rates.where(suffix.isin(suffixes))
        .groupBy(curve, "date")
        .agg(
            *[
                F.max(when(suffix == name, col("value"))).alias(name)
                for name in suffixes
            ]
        )
        .dropna(subset=suffixes)
        .select(
            "curve",
            *[
                (col(name) - lag(name).over(curve_window)).alias(name)
                for name in suffixes
            ],
        )
        .groupBy("curve")
        .agg(
            count(suffixes[0]).alias("steps"),
            sum(covar_samp(name, name) for name in suffixes).alias("variance"),
            array(
                *[covar_samp(*sorted((a, b))) for a in suffixes for b in suffixes]
            ).alias("covariance"),
        )
        .where((col("steps") >= min_steps) & (col("variance") > _VARIANCE_EPSILON))
        .select("curve", "covariance")
    )


def _principal_components(covariance_col: str, dim: int, num_factors: int) -> Column:
    """Compute the leading eigenvectors and explained variance ratios of flattened matrices, per Arrow batch."""

    @pandas_udf("shares array<double>, loadings array<array<double>>")
    def decompose(covariances: pd.Series) -> pd.DataFrame:
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.array(covariances.tolist()).reshape(-1, dim, dim)
        )
        eigenvalues = eigenvalues[:, ::-1].clip(min=0)
        loadings = eigenvectors.transpose(0, 2, 1)[:, ::-1][:, :num_factors]
        largest = np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=2, keepdims=True), axis=2
        )
        variance_ratios = eigenvalues[:, :num_factors] / eigenvalues.sum(
            axis=1, keepdims=True
        )
        return pd.DataFrame(
            {
                "shares": variance_ratios.tolist(),
                "loadings": (loadings * np.sign(largest)).tolist(),
            }
        )

    return decompose(covariance_col)


def compute_curve_factors(
    rates: DataFrame, tenors: Sequence[int] = TENORS, num_factors: int = 3
) -> DataFrame:
    """Run PCA on each curve's rate changes and return a ``loading`` per factor and tenor.

    Each factor's sign is chosen so that its largest-magnitude loading is positive.
    """
    return (
        compute_curve_covariances(rates, tenors)
        .withColumn(
            "components", _principal_components("covariance", len(tenors), num_factors)
        )
        .select(
            "curve",
            "components.shares",
            posexplode("components.loadings").alias("index", "vector"),
        )
        .select("*", posexplode("vector").alias("place", "loading"))
        .select(
            "curve",
            (col("index") + 1).alias("factor"),
            get(lit(list(tenors)), "place").alias("tenor"),
            "loading",
            get("shares", "index").alias("variance_share"),
        )
    )
