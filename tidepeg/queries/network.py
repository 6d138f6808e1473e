"""Queries over the USDT payment graph."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs
from tidepeg.analytics import network


def address_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of unlabelled addresses, excluding paths through known services."""
    inputs = Inputs(spark, data_dir)
    return network.clusters(inputs["token_transfers"], inputs["address_labels"])


def hops_to_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hop count between each address and the nearest registered exchange wallet."""
    inputs = Inputs(spark, data_dir)
    return network.registry_distances(
        inputs["token_transfers"], inputs["wallet_registry"]
    )


def trace_minted_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest possible arrival time of newly minted USDT at each address."""
    inputs = Inputs(spark, data_dir)
    return network.minted_funds_reach(
        inputs["token_transfers"], inputs["address_labels"]
    )


def address_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each address's centrality in the USDT payment graph."""
    return network.flow_rank(Inputs(spark, data_dir)["token_transfers"])


def exchange_exposure_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each address's USDT that came from each exchange, over any number of hops."""
    inputs = Inputs(spark, data_dir)
    return network.exchange_exposure(
        inputs["token_transfers"], inputs["address_labels"]
    )
