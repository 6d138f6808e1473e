"""Enrichment of transfers with sender and receiver address labels.

The label table grows with the chain, so it never gets a broadcast hint. Exchange hot wallets skew the join keys, so
every join uses ``lookup_join``.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
    lower,
    sequence,
)

from tidepeg.operators.joins import lookup_join

Side = Literal["from", "to"]

UNLABELLED = "unlabelled"


def normalise_addresses(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``address`` and lowercase the remaining addresses for case-insensitive matching."""
    return df.filter(col("address").isNotNull()).withColumn("address", lower("address"))


def addresses(df: DataFrame) -> DataFrame:
    """Return the distinct lowercase addresses in a label table or registry."""
    return normalise_addresses(df).select("address").distinct()


def filter_by_role(labels: DataFrame, role: str) -> DataFrame:
    """Return the labels whose lowercased address name contains a role such as ``hot_wallet``."""
    return labels.filter(lower("address_name").contains(role))


def filter_exchange_labels(labels: DataFrame) -> DataFrame:
    """Return the labels of centralised exchanges."""
    return labels.filter(col("label_type") == "cex")


def entities(labels: DataFrame) -> DataFrame:
    """Return one ``entity`` per address, its minimum label, so that joins cannot duplicate transfers."""
    return (
        normalise_addresses(labels)
        .dropna(subset="label")
        .groupBy("address")
        .agg(F.min("label").alias("entity"))
    )


def enrich_side(
    transfers: DataFrame, dimension: DataFrame, side: Side, how: str = "left"
) -> DataFrame:
    """Join a dimension keyed by lowercase ``address`` to one side, prefixing its columns (e.g. ``to_entity``)."""
    return lookup_join(
        transfers,
        dimension.toDF(*[f"{side}_{name}" for name in dimension.columns]),
        [f"{side}_address"],
        how,
    )


def enrich_both_sides(transfers: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add the dimension columns for both the sender and the receiver. Unmatched addresses get nulls."""
    return enrich_side(enrich_side(transfers, dimension, "from"), dimension, "to")


def fill_unlabelled(entity_col: str) -> Column:
    """Replace nulls in the entity column with ``UNLABELLED``."""
    return coalesce(entity_col, lit(UNLABELLED)).alias(entity_col)


def with_membership(transfers: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``from_member`` and ``to_member`` flags for addresses in ``members``, which must be distinct."""
    flagged = enrich_both_sides(transfers, members.withColumn("member", lit(True)))
    return flagged.fillna(False, ["from_member", "to_member"])


def exclude_members(transfers: DataFrame, members: DataFrame, side: Side) -> DataFrame:
    """Return the transfers whose address on the given side is not in ``members``."""
    return enrich_side(transfers, members, side, "left_anti")


def count_labels(labels: DataFrame) -> DataFrame:
    """Count the rows for each ``label`` and lowercase ``address``."""
    return normalise_addresses(labels).groupBy("address", "label").count()


def filter_involved_addresses(
    dimension: DataFrame, transfers: DataFrame, *address_cols: str
) -> DataFrame:
    """Filter a dimension keyed by lowercase ``address`` to addresses in any of the transfers' ``address_cols``.

    For a small batch of transfers this only scans the dimension, whereas an outer join would shuffle all of it.
    """
    involved = transfers.select(
        explode(array(*map(lower, address_cols))).alias("address")
    ).distinct()
    return lookup_join(dimension, involved, ["address"], "left_semi")


def label_transfers(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Convert transfers to flows: one row per combination of transfer, sender label row and receiver label row.

    All labels are kept, so sums over flows count a transfer once per label; use ``entities`` to avoid that. Addresses
    keep their original case, the timestamp is renamed to ``date`` and the amount to ``usdt_amount``.
    """
    return label_with_counts(transfers, count_labels(labels))


def label_with_counts(transfers: DataFrame, label_counts: DataFrame) -> DataFrame:
    """Label transfers like ``label_transfers``, using labels pre-aggregated by ``count_labels``.

    Duplicate label rows are joined once and exploded afterwards, because Spark cannot split a skewed key on the
    nullable side of an outer join.
    """
    for side in ("from", "to"):
        keyed = transfers.withColumn("address", lower(f"{side}_address"))
        transfers = (
            lookup_join(
                keyed,
                label_counts.toDF("address", f"{side}_entity", "copies"),
                ["address"],
            )
            .withColumn("copies", explode_outer(sequence(lit(1), "copies")))
            .drop("address", "copies")
        )
    return transfers.withColumnsRenamed(
        {"block_timestamp": "date", "amount": "usdt_amount"}
    )
