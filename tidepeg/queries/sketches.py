"""Approximate queries that trade a small, known error for much less shuffling and sorting."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs
from tidepeg.analytics import sketches


def approx_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct active address counts per stablecoin."""
    return sketches.estimate_active_addresses(
        Inputs(spark, data_dir)["token_transfers"]
    )


def approx_transfer_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of incoming USDT transfer amounts per entity."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_amount_quantiles(
        inputs["token_transfers"], inputs["address_labels"]
    )


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that receive at least 0.5% of all transfers. These heavy hitters are likely hot wallets."""
    return sketches.find_frequent_receivers(Inputs(spark, data_dir)["token_transfers"])


def approx_exchange_user_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of USDT senders shared by each pair of exchanges."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_exchange_user_overlap(
        inputs["token_transfers"], inputs["address_labels"]
    )
