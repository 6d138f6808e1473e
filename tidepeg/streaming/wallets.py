"""Streaming job that registers exchange wallets as their transactions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tidepeg.operators.labels import normalise_addresses, filter_involved_addresses
from tidepeg.operators.wallets import (
    DEFAULT_SEARCH,
    WalletSearch,
    find_named_wallets,
    receipts,
    find_unregistered_wallets,
)
from tidepeg.scratch import materialize
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.streaming.runtime import AVAILABLE_NOW, StreamOptions, start_foreach_batch


def get_discoveries_table(warehouse: Warehouse) -> Table:
    """Return the table of newly discovered wallets and earlier ``first_seen`` corrections, partitioned by batch ID."""
    schema = "address string, entity string, label string, first_seen timestamp, batch_id bigint"
    return warehouse.table("wallet_sightings", schema, ("batch_id",))


def read_discovered_wallets(warehouse: Warehouse) -> DataFrame:
    """Return the wallets registered by the stream, each with its earliest known transaction time."""
    discoveries = get_discoveries_table(warehouse).read()
    return discoveries.groupBy("address").agg(
        *[F.min(name).alias(name) for name in ("entity", "label", "first_seen")]
    )


def discover_wallets(
    transactions: DataFrame,
    labels: DataFrame,
    warehouse: Warehouse,
    registry: Table,
    options: StreamOptions = AVAILABLE_NOW,
    search: WalletSearch = DEFAULT_SEARCH,
) -> StreamingQuery:
    """Register each of the exchange's wallets once, as soon as a transaction shows it is active.

    All state is stored in the append-only discoveries and registry tables, so transactions may arrive arbitrarily
    late. Labels are read once at startup.
    """
    table = get_discoveries_table(warehouse)
    candidates = materialize(find_named_wallets(labels, search))

    def filter_unregistered(wallets: DataFrame, batch: DataFrame) -> DataFrame:
        return find_unregistered_wallets(
            wallets,
            filter_involved_addresses(
                normalise_addresses(registry.read()), batch, "to_address"
            ),
        )

    def compute_discoveries(batch: DataFrame, history: DataFrame) -> DataFrame:
        known_wallets = (
            filter_involved_addresses(history, batch, "to_address")
            .groupBy("address")
            .agg(F.min("first_seen").alias("known"))
        )
        active_wallets = candidates.join(receipts(batch, search), "address").join(
            known_wallets, "address", "left"
        )
        new_wallets = filter_unregistered(
            active_wallets.filter(col("known").isNull()), batch
        )
        return new_wallets.unionByName(
            active_wallets.filter(col("first_seen") < col("known"))
        )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_current_batch = col("batch_id") == batch_id
        # On replay, reuse the batch's original discoveries, since its wallets may already be registered.
        if table.read().filter(is_current_batch).isEmpty():
            discoveries = compute_discoveries(batch, table.read()).withColumn(
                "batch_id", lit(batch_id)
            )
            table.write(discoveries, "replace_partitions", clustered=True)
        registry.write(
            filter_unregistered(table.read().filter(is_current_batch), batch)
        )

    return start_foreach_batch(
        transactions.select("to_address", "block_timestamp"),
        warehouse,
        table,
        options,
        write_batch,
    )
