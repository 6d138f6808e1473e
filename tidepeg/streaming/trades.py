"""Streaming job that computes sliding-window VWAP from exchange trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, timestamp_millis, to_date, window
from pyspark.sql.streaming import StreamingQuery

from tidepeg.operators.bars import MARKET_KEY
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.streaming.runtime import (
    AVAILABLE_NOW,
    StreamOptions,
    start_foreach_batch,
    apply_watermark,
)


def get_sliding_vwap_table(warehouse: Warehouse) -> Table:
    """Return the table of VWAP per market and window, partitioned by window start date."""
    return warehouse.table(
        "sliding_vwap",
        "exchange string, symbol string, window_start timestamp, trade_count bigint, volume double, vwap double,"
        " day date",
        ("day",),
    )


def track_sliding_vwap(
    trades: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Maintain each market's volume-weighted average price over sliding windows of deduplicated trades.

    The stream emits updated totals for changed windows, and only the affected day partitions are rewritten.
    """
    table = get_sliding_vwap_table(warehouse)
    price, amount = col("price"), col("amount")
    valid_trades = trades.filter((price > 0) & (amount > 0)).withColumn(
        "traded_at", timestamp_millis("timestamp")
    )
    windows = (
        apply_watermark(valid_trades, "traded_at", options)
        .dropDuplicates([*MARKET_KEY, "id", "traded_at"])
        .groupBy(*MARKET_KEY, window("traded_at", length, slide))
        .agg(
            count("*").alias("trade_count"),
            F.sum(amount).alias("volume"),
            (F.sum(price * amount) / F.sum(amount)).alias("vwap"),
        )
        .withColumns(
            {"window_start": col("window.start"), "day": to_date("window.start")}
        )
    )

    def get_latest_totals(df: DataFrame) -> DataFrame:
        totals = [
            max_by(name, "trade_count").alias(name)
            for name in ("trade_count", "volume", "vwap")
        ]
        return df.groupBy("day", *MARKET_KEY, "window_start").agg(*totals)

    return start_foreach_batch(
        windows,
        warehouse,
        table,
        options,
        lambda batch, _: table.merge(batch, get_latest_totals),
    )
