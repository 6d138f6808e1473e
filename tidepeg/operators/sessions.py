"""Sessionization of each address's transfers by inactivity gap."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, unix_micros

from tidepeg.functions.times import MICROSECOND


def payments_to_sessions(payments: DataFrame) -> DataFrame:
    """Convert each payment to a single-transfer session keyed by the sender's ``address``."""
    return payments.select(
        col("from_address").alias("address"),
        col("block_timestamp").alias("first_at"),
        col("block_timestamp").alias("last_at"),
        lit(1).alias("transfers"),
        col("amount").alias("volume"),
    )


def _session_merge_aggs() -> list[Column]:
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("transfers").alias("transfers"),
        F.sum("volume").alias("volume"),
    ]


def merge_sessions(sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each address's sessions that overlap or are at most ``gap`` apart.

    Sessions that start in the same time bucket of width ``gap`` always merge, so they are pre-aggregated. This limits
    skew: even a hot address contributes only one row per bucket, not one per transfer, to the gap detection window.
    """
    time_bucket = floor(unix_micros("first_at") / (gap // MICROSECOND)).alias("slot")
    address_window = Window.partitionBy("address").orderBy("slot")
    previous_max_end = F.max("last_at").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.groupBy("address", time_bucket)
        .agg(*_session_merge_aggs())
        .withColumn("after_pause", col("first_at") > previous_max_end + lit(gap))
        .withColumn(
            "session",
            count_if("after_pause").over(
                address_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("address", "session")
        .agg(*_session_merge_aggs())
        .drop("session")
    )
