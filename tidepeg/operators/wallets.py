"""Exchange wallet discovery by name prefix and transaction activity."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    regexp_extract,
    substring,
    when,
)

from tidepeg.operators.joins import lookup_join
from tidepeg.operators.labels import (
    addresses,
    normalise_addresses,
    filter_exchange_labels,
)
from tidepeg.operators.transfers import filter_by_period

# The registry label for exchange wallets, and the separators allowed after the exchange prefix in a wallet name.
WALLET_LABEL = "CEX"
NAME_SEPARATORS = (" ", "-")


@dataclass(frozen=True)
class WalletSearch:
    """Search criteria: an exchange name prefix and the inclusive period in which wallets must receive a transaction."""

    name_prefix: str = "binance"
    active_from: datetime = datetime(2022, 1, 1)
    active_until: datetime = datetime(2024, 12, 31)


DEFAULT_SEARCH = WalletSearch()


def _normalise_address_names(labels: DataFrame) -> DataFrame:
    return normalise_addresses(labels).select(
        "address", lower("address_name").alias("name")
    )


def _has_exchange_prefix(exchange: Column) -> Column:
    separator = substring("name", length(exchange) + 1, 1)
    return col("name").startswith(exchange) & separator.isin(*NAME_SEPARATORS)


def _to_registry_rows(address_names: DataFrame, *keys: str) -> DataFrame:
    return address_names.groupBy(*keys).agg(
        F.min("name").alias("entity"), lit(WALLET_LABEL).alias("label")
    )


def find_named_wallets(
    labels: DataFrame, search: WalletSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return one registry row per address whose name has the exchange prefix, with the minimum match as ``entity``."""
    return _to_registry_rows(
        _normalise_address_names(labels).filter(
            _has_exchange_prefix(lit(search.name_prefix.lower()))
        ),
        "address",
    )


def receipts(
    transactions: DataFrame, search: WalletSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return each recipient ``address`` and its ``first_seen`` timestamp within the activity window."""
    return (
        filter_by_period(transactions, search.active_from, search.active_until)
        .dropna(subset="to_address")
        .groupBy(lower("to_address").alias("address"))
        .agg(F.min("block_timestamp").alias("first_seen"))
    )


def find_active_wallets(
    labels: DataFrame, transactions: DataFrame, search: WalletSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return the exchange's active wallets. Both join sides are pre-aggregated by address to avoid hot keys."""
    return find_named_wallets(labels, search).join(
        receipts(transactions, search), "address", "left_semi"
    )


def find_active_wallets_by_exchange(
    labels: DataFrame, transactions: DataFrame, search: WalletSearch = DEFAULT_SEARCH
) -> DataFrame:
    """Return the active wallets of every labelled exchange, using only the activity window from ``search``.

    A wallet name can only match an exchange with the same first word, so prefix matching uses an equi-join on it.
    """

    def extract_first_word(column: str) -> Column:
        return regexp_extract(column, f"^[^{''.join(NAME_SEPARATORS)}]*", 0)

    exchanges = (
        filter_exchange_labels(labels)
        .select(lower("label").alias("exchange"))
        .distinct()
    )
    candidates = lookup_join(
        _normalise_address_names(labels).withColumn("word", extract_first_word("name")),
        exchanges.withColumn("word", extract_first_word("exchange")),
        ["word"],
        "inner",
    )
    wallets = _to_registry_rows(
        candidates.filter(_has_exchange_prefix(col("exchange"))), "exchange", "address"
    )
    return wallets.join(receipts(transactions, search), "address", "left_semi").select(
        *wallets.columns
    )


def find_unregistered_wallets(wallets: DataFrame, registry: DataFrame) -> DataFrame:
    """Return wallets missing from the registry's normalised addresses. Null registry addresses are ignored."""
    return wallets.join(addresses(registry), "address", "left_anti").select(
        *wallets.columns
    )


def reconcile_registry(registry: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return one row per registered or active address, with its current entity name and upsert ``action``."""
    registered_wallets = (
        normalise_addresses(registry)
        .groupBy("address")
        .agg(
            F.min("entity").alias("old_entity"),
            F.min("label").alias("old_label"),
            lit(True).alias("registered"),
        )
    )
    action = (
        when(col("registered").isNull(), "inserted")
        .when(col("entity").isNull(), "kept")
        .when(col("entity") == col("old_entity"), "unchanged")
        .otherwise("updated")
    )
    return registered_wallets.join(wallets, "address", "full").select(
        "address",
        coalesce("entity", "old_entity").alias("entity"),
        coalesce("label", "old_label").alias("label"),
        "old_entity",
        action.alias("action"),
    )
