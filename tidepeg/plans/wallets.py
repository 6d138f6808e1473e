"""Loads that maintain the registry of exchange wallets."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit

from tidepeg.operators.labels import addresses
from tidepeg.operators.ordering import number_rows
from tidepeg.operators.wallets import (
    DEFAULT_SEARCH,
    WalletSearch,
    find_active_wallets,
    reconcile_registry,
    find_unregistered_wallets,
)
from tidepeg.scratch import Staged
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.sources.inputs import SCHEMAS

log = logging.getLogger(__name__)

REGISTRY_TABLE = "wallet_registry"
PAGE_SIZE = 100_000


@dataclass(frozen=True)
class WalletLoadResult:
    """Counts of the active wallets that a run found and of those it inserted into the registry."""

    found: int
    inserted: int


def registry_table(warehouse: Warehouse, name: str = REGISTRY_TABLE) -> Table:
    """Return the table of known exchange wallets, with each wallet's name in ``entity``."""
    return warehouse.table(name, SCHEMAS["wallet_registry"])


def seed_registry(
    wallets: DataFrame, warehouse: Warehouse, name: str = REGISTRY_TABLE
) -> Table:
    """Return the registry table, seeding it with ``wallets`` if it is empty."""
    registry = registry_table(warehouse, name)
    if registry.read().isEmpty():
        registry.write(wallets)
    return registry


def load_wallets(
    labels: DataFrame,
    transactions: DataFrame,
    registry: Table,
    search: WalletSearch = DEFAULT_SEARCH,
) -> WalletLoadResult:
    """Insert the exchange's active wallets that are missing from the registry. The load is idempotent."""
    with Staged(find_active_wallets(labels, transactions, search)) as wallets:
        result = WalletLoadResult(
            wallets.rows,
            registry.write(find_unregistered_wallets(wallets.frame, registry.read())),
        )
    log.info(
        "%s: %d wallets found, %d inserted",
        registry.name,
        result.found,
        result.inserted,
    )
    return result


def numbered_wallets_table(warehouse: Warehouse) -> Table:
    """Return the table of wallets per paginated load, numbered by address and flagged if unregistered at its start."""
    schema = "rownum bigint, address string, entity string, label string, inserted boolean, load_name string"
    return warehouse.table("numbered_wallets", schema, ("load_name",))


def wallet_pages(
    warehouse: Warehouse, load_name: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the numbered wallets of a paginated load with their zero-based ``page``."""
    wallets = (
        numbered_wallets_table(warehouse).read().filter(col("load_name") == load_name)
    )
    page = floor((col("rownum") - 1) / page_size).alias("page")
    return wallets.select("rownum", page, "address", "entity", "label", "inserted")


def load_wallet_pages(
    labels: DataFrame,
    transactions: DataFrame,
    warehouse: Warehouse,
    registry: Table,
    load_name: str,
    search: WalletSearch = DEFAULT_SEARCH,
    *,
    page_size: int = PAGE_SIZE,
    offset: int = 0,
    pages: int | None = None,
) -> WalletLoadResult:
    """Insert the new wallets after ``offset``, limited to ``pages`` pages if given, and report counts per page.

    Row numbers are persisted the first time a ``load_name`` is used, so offsets stay stable when the load is
    resumed. All pages of one call are inserted together, and overlapping offsets never insert duplicates.
    """
    if wallet_pages(warehouse, load_name).isEmpty():
        registered = addresses(registry.read()).withColumn("inserted", lit(False))
        wallets = (
            find_active_wallets(labels, transactions, search)
            .join(registered, "address", "left")
            .fillna({"inserted": True})
        )
        numbered = number_rows(wallets, ["address"], "rownum").withColumn(
            "load_name", lit(load_name)
        )
        numbered_wallets_table(warehouse).write(
            numbered, "replace_partitions", clustered=True
        )
    fetched = wallet_pages(warehouse, load_name, page_size).filter(
        col("rownum") > offset
    )
    if pages is not None:
        fetched = fetched.filter(col("rownum") <= offset + pages * page_size)
    with Staged(
        find_unregistered_wallets(fetched.filter("inserted"), registry.read())
    ) as new_wallets:
        registry.write(new_wallets.frame)
        fetched_per_page = fetched.groupBy("page").agg(count("*").alias("fetched"))
        inserted_per_page = new_wallets.frame.groupBy("page").agg(
            count("*").alias("inserted")
        )
        report = warehouse.report(
            "wallet_pages",
            fetched_per_page.join(inserted_per_page, "page", "left").fillna(0),
        )
    result = WalletLoadResult(
        report.agg(F.sum("fetched")).first()[0] or 0, new_wallets.rows
    )
    log.info(
        "%s: %d wallets fetched after offset %d, %d inserted",
        registry.name,
        result.found,
        offset,
        result.inserted,
    )
    return result


def rebuilds_table(warehouse: Warehouse, registry: Table) -> Table:
    """Return the table of registry snapshots, one per rebuild, with the action taken on each address."""
    schema = f"{registry.schema}, old_entity string, action string, load_name string"
    return warehouse.table(f"{registry.name}_rebuilds", schema, ("load_name",))


def missing_address_table(warehouse: Warehouse, registry: Table) -> Table:
    """Return the quarantine table for rows that rebuilds removed from the registry for having a null address."""
    schema = f"{registry.schema}, load_name string"
    return warehouse.table(
        f"quarantine/{registry.name}_addressless", schema, ("load_name",)
    )


def rebuild_registry(
    labels: DataFrame,
    transactions: DataFrame,
    warehouse: Warehouse,
    registry: Table,
    load_name: str,
    search: WalletSearch = DEFAULT_SEARCH,
) -> DataFrame:
    """Rewrite the registry with one current row per address, and return each address with the action taken.

    Rows with a null address are quarantined. A snapshot is stored under ``load_name`` before the registry is
    overwritten, so an interrupted run loses no data and can be completed by retrying with the same name. A
    retry keeps the existing snapshot rows and adds any addresses that have appeared since.
    """
    rebuilds = rebuilds_table(warehouse, registry)
    quarantine = missing_address_table(warehouse, registry)
    is_current_load = col("load_name") == load_name
    existing = registry.read()
    prior_snapshot = rebuilds.read().filter(is_current_load).drop("load_name")
    reconciled = reconcile_registry(
        existing, find_active_wallets(labels, transactions, search)
    )
    snapshot = prior_snapshot.unionByName(
        reconciled.join(prior_snapshot, "address", "left_anti")
    )
    for table, df in (
        (quarantine, existing.filter(col("address").isNull())),
        (rebuilds, snapshot),
    ):
        table.write(
            df.withColumn("load_name", lit(load_name)),
            "replace_partitions",
            clustered=True,
        )
    rebuilt = rebuilds.read().filter(is_current_load)
    registry.write(rebuilt, "replace")
    return rebuilt.select("address", "entity", "old_entity", "action")
