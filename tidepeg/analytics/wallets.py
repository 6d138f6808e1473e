"""Exchange wallet activity metrics and data quality checks for address labels."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    lower,
    size,
    sort_array,
    when,
)

from tidepeg.functions.numbers import total
from tidepeg.functions.times import seconds_between
from tidepeg.operators.asof import asof_join
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.labels import (
    addresses,
    normalise_addresses,
    enrich_side,
    enrich_both_sides,
    entities,
    filter_by_role,
    with_membership,
)
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    deduplicate_transfers,
    explode_legs,
    filter_by_token,
    get_payments,
    transfer_day,
)
from tidepeg.scratch import materialize


def compute_registry_flows(transfers: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute daily USDT inflow, outflow, internal volume and external address counts for registered wallets."""
    from_member = col("from_member")
    to_member = col("to_member")
    is_inflow = to_member & ~from_member
    is_outflow = from_member & ~to_member
    external_address = when(is_inflow, col("from_address")).when(
        is_outflow, col("to_address")
    )
    payments = deduplicate_transfers(
        get_payments(transfers), transfer_day(), *ADDRESS_COLUMNS, "amount"
    )
    return (
        with_membership(payments, addresses(registry))
        .filter(from_member | to_member)
        .groupBy("day", from_member, to_member, external_address.alias("outsider"))
        .agg(F.sum("amount").alias("amount"))
        .groupBy("day")
        .agg(
            total("amount", is_inflow).alias("inflow"),
            total("amount", is_outflow).alias("outflow"),
            total("amount", from_member & to_member).alias("internal"),
            count(when(is_inflow, col("outsider"))).alias("depositors"),
            count(when(is_outflow, col("outsider"))).alias("withdrawers"),
        )
    )


def build_activity_profile(
    registry: DataFrame,
    transactions: DataFrame,
    dormant_after: timedelta = timedelta(days=365),
) -> DataFrame:
    """Aggregate incoming transactions per registered wallet. Dormancy is relative to the latest block timestamp."""
    incoming_stats = transactions.groupBy(lower("to_address").alias("address")).agg(
        count("*").alias("tx_count"),
        count_distinct(lower("from_address")).alias("senders"),
        F.sum("value").alias("value_received"),
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
    )
    cutoff = transactions.agg(F.max("block_timestamp") - lit(dormant_after)).scalar()
    state = when(col("last_seen").isNull(), "unused").when(
        col("last_seen") < cutoff, "dormant"
    )
    return (
        addresses(registry)
        .join(incoming_stats, "address", "left")
        .fillna(0, ["tx_count", "senders", "value_received"])
        .withColumn("state", state.otherwise("active"))
    )


def discover_deposit_wallets(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Find unlabelled addresses that receive USDT and send it only to the hot wallets of a single exchange."""
    is_outgoing = col("outgoing")
    edges = (
        deduplicate_transfers(
            get_payments(transfers).dropna(subset=ADDRESS_COLUMNS),
            *ADDRESS_COLUMNS,
            "amount"
        )
        .groupBy(*ADDRESS_COLUMNS)
        .agg(count("*").alias("transfers"), F.sum("amount").alias("amount"))
    )
    destination = when(is_outgoing, col("to_entity"))
    is_single_exchange = (F.min(destination) == F.max(destination)) & ~bool_or(
        is_outgoing & destination.isNull()
    )
    return (
        explode_legs(
            enrich_side(edges, entities(filter_by_role(labels, "hot_wallet")), "to")
        )
        .groupBy(col("party").alias("address"))
        .agg(
            when(is_single_exchange, F.min(destination)).alias("exchange"),
            total("transfers", is_outgoing).alias("sweeps"),
            total("amount", is_outgoing).alias("swept_amount"),
            count_if(~is_outgoing).alias("depositors"),
        )
        .filter(col("exchange").isNotNull() & (col("depositors") > 0))
        .join(addresses(labels), "address", "left_anti")
    )


def compute_sweep_delays(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the delay from each USDT transfer into a deposit wallet to that wallet's next outgoing transfer."""
    wallets = addresses(filter_by_role(labels, "deposit_wallet")).withColumnRenamed(
        "address", "wallet"
    )
    legs = explode_legs(get_payments(transfers)).withColumnRenamed("party", "wallet")
    wallet_legs = lookup_join(legs, wallets, ["wallet"], "left_semi")
    deduped_legs = materialize(
        deduplicate_transfers(
            wallet_legs, "wallet", "amount", "block_timestamp", "outgoing"
        )
    )
    deposits = (
        deduped_legs.filter(~col("outgoing"))
        .withColumnRenamed("block_timestamp", "deposited_at")
        .drop("outgoing")
    )
    sweeps = deduped_legs.filter("outgoing").select(
        "wallet", col("block_timestamp").alias("swept_at")
    )
    deposits_with_sweeps = asof_join(
        deposits, sweeps, ["wallet"], "deposited_at", "swept_at", "after"
    )
    return deposits_with_sweeps.withColumn(
        "delay_seconds", seconds_between("deposited_at", "swept_at")
    )


def find_duplicate_labels(labels: DataFrame) -> DataFrame:
    """Find addresses with multiple label rows and flag conflicting labels, ignoring case."""
    distinct_labels = sort_array(collect_set(lower("label")))
    return (
        normalise_addresses(labels.withColumn("spelling", col("address")))
        .groupBy("address")
        .agg(
            count("*").alias("label_rows"),
            count_distinct("spelling").alias("spellings"),
            size(distinct_labels).cast("bigint").alias("distinct_labels"),
            array_join(distinct_labels, "|").alias("label_list"),
            (size(distinct_labels) > 1).alias("conflicting"),
        )
        .filter(col("label_rows") > 1)
    )


def compute_label_coverage(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute daily label coverage of USDT transfers, and flow table row count and volume after join fan-out."""
    label_counts = (
        normalise_addresses(labels).groupBy("address").agg(count("*").alias("labels"))
    )
    deduped_transfers = deduplicate_transfers(
        filter_by_token(transfers),
        transfer_day(),
        lower("from_address").alias("from_address"),
        lower("to_address").alias("to_address"),
        "amount",
    )
    fan_out = coalesce("from_labels", lit(1)) * coalesce("to_labels", lit(1))
    return (
        enrich_both_sides(deduped_transfers, label_counts)
        .groupBy("day")
        .agg(
            count("*").alias("transfers"),
            total("amount").alias("volume"),
            count("from_labels").alias("sender_labelled"),
            count("to_labels").alias("receiver_labelled"),
            count_if(coalesce("from_labels", "to_labels").isNull()).alias("unlabelled"),
            F.sum(fan_out).alias("labelled_rows"),
            total(fan_out * col("amount")).alias("labelled_volume"),
        )
    )
