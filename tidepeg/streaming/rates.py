"""Streaming job that tracks the latest rate observations per series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    desc,
    explode,
    lit,
    pmod,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tidepeg.operators.ordering import top_n_per_group
from tidepeg.operators.series import parse_observations
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.streaming.runtime import AVAILABLE_NOW, StreamOptions, start_foreach_batch

_OBSERVATION_SCHEMA = "struct<date date, fetched_at timestamp, value double>"
_NUM_SHARDS = 8


def get_latest_rates_table(warehouse: Warehouse) -> Table:
    """Return the table that holds one row per series, with its ``latest`` and ``previous`` observations."""
    schema = f"series_id string, latest {_OBSERVATION_SCHEMA}, previous {_OBSERVATION_SCHEMA}, shard int"
    return warehouse.table("latest_rates", schema, ("shard",))


def latest_rates(warehouse: Warehouse) -> DataFrame:
    """Return each series' latest value, previous value and the change between them."""
    rates_df = get_latest_rates_table(warehouse).read()
    return rates_df.select(
        "series_id",
        "latest.date",
        "latest.value",
        col("previous.date").alias("previous_date"),
        col("previous.value").alias("previous_value"),
        (col("latest.value") - col("previous.value")).alias("change"),
    )


def _get_latest_two_observations(rows: DataFrame) -> DataFrame:
    deduplicated_df = (
        rows.select(
            "shard",
            "series_id",
            explode(array_compact(array("latest", "previous"))).alias("reading"),
        )
        .groupBy("shard", "series_id", "reading.date")
        .agg(F.max("reading").alias("reading"))
    )
    return (
        top_n_per_group(deduplicated_df, ["series_id"], [desc("date")], 2)
        .groupBy("shard", "series_id")
        .agg(
            F.max("reading").alias("latest"),
            F.max(when(col("rank") == 2, col("reading"))).alias("previous"),
        )
    )


def track_latest_rates(
    observations: DataFrame,
    warehouse: Warehouse,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that upserts the two latest observations for each series.

    Revisions for the same date are deduplicated by latest ``fetched_at``, with ties broken by the highest value.
    A date that falls out of the latest two can never re-enter them, so no other state is needed per series.
    """
    table = get_latest_rates_table(warehouse)
    valid_df = parse_observations(observations).dropna(subset="value")
    updates_df = valid_df.select(
        "series_id",
        struct("date", "fetched_at", "value").alias("latest"),
        lit(None).cast(_OBSERVATION_SCHEMA).alias("previous"),
        pmod(F.hash("series_id"), lit(_NUM_SHARDS)).alias("shard"),
    )
    return start_foreach_batch(
        updates_df,
        warehouse,
        table,
        options,
        lambda batch_df, _: table.merge(batch_df, _get_latest_two_observations),
    )
