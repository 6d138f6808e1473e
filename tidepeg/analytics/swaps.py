"""DEX pool swaps, reconstructed from the transfers of each transaction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct, when

from tidepeg.functions.assets import STABLECOINS
from tidepeg.functions.numbers import varies
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.labels import addresses
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    filter_distinct_parties,
    deduplicate_transfers,
    explode_legs,
)


def detect_pool_swaps(
    transfers: DataFrame, labels: DataFrame, stablecoins: Sequence[str] = STABLECOINS
) -> DataFrame:
    """Detect transactions in which a pool swapped exactly one token for another, at least one being a stablecoin.

    The trader is the sender of the first transfer into the pool. A transfer between two pools counts for both.
    """
    valid_transfers = transfers.filter("symbol is not null and amount > 0").withColumns(
        {c: lower(c) for c in ADDRESS_COLUMNS}
    )
    pools = addresses(labels.filter(col("label_type") == "dex")).toDF("party")
    pool_legs = lookup_join(
        explode_legs(filter_distinct_parties(valid_transfers)),
        pools,
        ["party"],
        "left_semi",
    )
    is_incoming = ~col("outgoing")
    is_outgoing = col("outgoing")

    def aggregate_side(prefix: str, condition: Column) -> list[Column]:
        symbol, amount = (
            when(condition, col(column)) for column in ("symbol", "amount")
        )
        return [
            when(~varies(symbol), F.min(symbol)).alias(f"{prefix}_symbol"),
            F.sum(amount).alias(f"{prefix}_amount"),
        ]

    first_payment = F.min(
        when(is_incoming, struct("event_index", "block_timestamp", "counterparty"))
    )
    sold_symbol = col("sold_symbol")
    bought_symbol = col("bought_symbol")
    return (
        deduplicate_transfers(
            pool_legs,
            "party",
            "counterparty",
            "outgoing",
            "symbol",
            "amount",
            "block_timestamp",
        )
        .groupBy("tx_hash", col("party").alias("pool"))
        .agg(
            first_payment["block_timestamp"].alias("swapped_at"),
            first_payment["counterparty"].alias("trader"),
            *aggregate_side("sold", is_incoming),
            *aggregate_side("bought", is_outgoing),
        )
        .filter(
            (sold_symbol != bought_symbol)
            & (sold_symbol.isin(*stablecoins) | bought_symbol.isin(*stablecoins))
        )
        .withColumn("rate", col("bought_amount") / col("sold_amount"))
    )
