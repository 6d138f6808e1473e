"""Segment addresses by USDT transfer count and volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, log1p

from tidepeg.functions.numbers import total
from tidepeg.models.training import fit_centroids, nearest_centroid, refine_centroids
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    deduplicate_transfers,
    explode_legs,
    get_payments,
)
from tidepeg.scratch import materialize

ACTIVITY_COLUMNS = ("sent_count", "received_count", "sent_amount", "received_amount")

_CELL_SIZE = 0.1


def aggregate_address_activity(transfers: DataFrame) -> DataFrame:
    """Return the count and total amount of USDT payments sent and received by each address."""
    outgoing = col("outgoing")
    return (
        explode_legs(
            deduplicate_transfers(get_payments(transfers), *ADDRESS_COLUMNS, "amount")
        )
        .groupBy(col("party").alias("address"))
        .agg(
            count_if(outgoing).alias("sent_count"),
            count_if(~outgoing).alias("received_count"),
            total("amount", outgoing).alias("sent_amount"),
            total("amount", ~outgoing).alias("received_amount"),
        )
    )


def segment_addresses(transfers: DataFrame, num_segments: int = 6) -> DataFrame:
    """Return each address's activity and k-means ``segment``.

    Features are log-transformed so that high-volume addresses do not dominate the clusters.
    """
    activity = materialize(aggregate_address_activity(transfers))
    features = [log1p(name) for name in ACTIVITY_COLUMNS]
    centroids = refine_centroids(
        activity, features, fit_centroids(activity, features, num_segments, _CELL_SIZE)
    )
    return activity.withColumn("segment", nearest_centroid(features, centroids))
