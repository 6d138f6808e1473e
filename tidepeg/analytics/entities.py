"""Stablecoin flows between labelled entities.

An address with multiple labels maps to a single entity, so transfers are not double-counted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    stddev_samp,
    trunc,
    try_divide,
    when,
)

from tidepeg.functions.assets import STABLECOINS
from tidepeg.functions.numbers import total
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.labels import (
    normalise_addresses,
    enrich_side,
    enrich_both_sides,
    entities,
    exclude_members,
    fill_unlabelled,
)
from tidepeg.operators.ordering import top_n_per_group
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    TRANSFER_KEY,
    deduplicate_transfers,
    to_decimal_amounts,
    explode_legs,
    get_payments,
    transfer_day,
    transfer_month,
)
from tidepeg.scratch import materialize


def compute_daily_netflow(
    transfers: DataFrame, labels: DataFrame, symbols: Sequence[str] = STABLECOINS
) -> DataFrame:
    """Compute exact inflow, outflow and net flow per day, coin and entity, excluding intra-entity transfers."""
    payments = deduplicate_transfers(
        to_decimal_amounts(get_payments(transfers, symbols)),
        transfer_day(),
        "symbol",
        *ADDRESS_COLUMNS,
        "amount"
    )
    external_payments = enrich_both_sides(payments, entities(labels)).filter(
        ~col("from_entity").eqNullSafe(col("to_entity"))
    )
    inflow = total("amount", ~col("outgoing"))
    outflow = total("amount", col("outgoing"))
    return (
        explode_legs(external_payments, "from_entity", "to_entity")
        .groupBy("day", "symbol", col("party").alias("entity"))
        .agg(
            inflow.alias("inflow"),
            outflow.alias("outflow"),
            (inflow - outflow).alias("net_flow"),
            count("*").alias("transfers"),
        )
    )


def build_flow_matrix(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate monthly USDT volume per entity pair, with its ``share`` of the sending entity's monthly total."""
    entity_lookup = entities(labels)
    payments = deduplicate_transfers(
        get_payments(transfers), transfer_month(), *ADDRESS_COLUMNS, "amount"
    )
    sender_totals = (
        enrich_side(payments, entity_lookup, "to")
        .groupBy("month", "from_address", fill_unlabelled("to_entity"))
        .agg(count("*").alias("transfers"), F.sum("amount").alias("volume"))
    )
    return (
        enrich_side(sender_totals, entity_lookup, "from")
        .groupBy("month", fill_unlabelled("from_entity"), "to_entity")
        .agg(
            F.sum("transfers").alias("transfers"),
            F.sum("volume").alias("volume"),
            count("from_address").alias("senders"),
        )
        .withColumn(
            "share",
            col("volume")
            / F.sum("volume").over(Window.partitionBy("month", "from_entity")),
        )
    )


def find_largest_transfers(
    transfers: DataFrame,
    labels: DataFrame,
    top_n: int = 10,
    symbols: Sequence[str] = STABLECOINS,
) -> DataFrame:
    """Return the ``top_n`` largest transfers per day and coin without shuffling the full input.

    A first pass hashes each group's amounts into a fixed number of buckets and takes the maximum of each. These
    maxima come from distinct transfers, so the ``top_n``-th largest is a lower bound for the result. Only transfers
    at or above that bound are deduplicated, ranked and labelled.
    """
    group_cols = ["day", "symbol"]
    payments = get_payments(transfers, symbols).withColumn("day", transfer_day())
    bucket_maxima = payments.groupBy(
        *group_cols, pmod(F.hash("amount"), lit(4 * top_n))
    ).agg(F.max("amount").alias("floor"))
    lower_bounds = (
        top_n_per_group(bucket_maxima, group_cols, [desc("floor")], top_n)
        .filter(col("rank") == top_n)
        .select(*group_cols, "floor")
    )
    candidates = lookup_join(payments, materialize(lower_bounds), group_cols).filter(
        col("amount") >= coalesce("floor", lit(0))
    )
    deduplicated = deduplicate_transfers(
        candidates, *group_cols, *ADDRESS_COLUMNS, "amount"
    )
    top_transfers = materialize(
        top_n_per_group(
            deduplicated, group_cols, [desc("amount"), *TRANSFER_KEY], top_n
        )
    )
    addresses = explode_legs(top_transfers).select(col("party").alias("address"))
    matched_labels = lookup_join(
        normalise_addresses(labels), addresses, ["address"], "left_semi"
    )
    return enrich_both_sides(top_transfers, entities(matched_labels)).select(
        *group_cols,
        "rank",
        *TRANSFER_KEY,
        "from_address",
        "from_entity",
        "to_address",
        "to_entity",
        "amount"
    )


def find_top_counterparties(
    transfers: DataFrame, labels: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each entity's top external senders by USDT volume, with their share of its total external inflow."""
    entity_lookup = entities(labels)
    payments = deduplicate_transfers(
        to_decimal_amounts(get_payments(transfers)).dropna(subset="from_address"),
        *ADDRESS_COLUMNS,
        "amount"
    )
    sender_totals = (
        enrich_side(payments, entity_lookup, "to", "inner")
        .groupBy("to_entity", "from_address")
        .agg(F.sum("amount").alias("volume"), count("*").alias("transfers"))
    )
    column_renames = {"to_entity": "entity", "from_address": "address"}
    external_senders = materialize(
        _filter_external_inflows(sender_totals, entity_lookup)
        .drop("from_entity")
        .withColumnsRenamed(column_renames)
    )
    inflow_totals = external_senders.groupBy("entity").agg(
        F.sum("volume").cast("double").alias("inflow")
    )
    top_senders = top_n_per_group(
        external_senders, ["entity"], [desc("volume"), "address"], top_n
    )
    share = try_divide(col("volume").cast("double"), "inflow").alias("share")
    return top_senders.join(inflow_totals, "entity").select(
        "entity", "rank", "address", "volume", "transfers", share
    )


def _filter_external_inflows(inflows: DataFrame, entity_lookup: DataFrame) -> DataFrame:
    return enrich_side(inflows, entity_lookup, "from").filter(
        ~col("from_entity").eqNullSafe(col("to_entity"))
    )


def build_inflow_calendar(inflows: DataFrame, transfers: DataFrame) -> DataFrame:
    """Return daily ``inflow`` per receiving entity from the first to the last USDT payment, filling gaps with 0.

    ``inflows`` must have ``to_entity``, ``day`` and ``amount`` columns. Each active day is exploded to cover the gap
    after it, and the first also covers the gap before it, so inflows are computed once with no date spine join.
    """
    date_range = (
        get_payments(transfers)
        .select(transfer_day())
        .agg(array(F.min("day"), F.max("day")))
        .scalar()
    )
    entity_window = Window.partitionBy("entity").orderBy("active_day")
    fill_start = when(
        lag("active_day").over(entity_window).isNull(), col("span")[0]
    ).otherwise(col("active_day"))
    fill_end = coalesce(
        date_sub(lead("active_day").over(entity_window), 1), col("span")[1]
    )
    daily_inflow = when(col("day") == col("active_day"), col("amount")).otherwise(0.0)
    return (
        inflows.groupBy(
            col("to_entity").alias("entity"), col("day").alias("active_day")
        )
        .agg(F.sum("amount").alias("amount"))
        .withColumn("span", date_range)
        .withColumn("covers", sequence(fill_start, fill_end))
        .withColumn("day", explode("covers"))
        .select("entity", "day", daily_inflow.alias("inflow"))
    )


def score_inflow_spikes(
    transfers: DataFrame,
    labels: DataFrame,
    baseline_days: int = 14,
    threshold: float = 3,
) -> DataFrame:
    """Flag spikes in each entity's daily external USDT inflow by z-score against the preceding ``baseline_days``."""
    entity_lookup = entities(labels)
    payments = deduplicate_transfers(
        get_payments(transfers), transfer_day(), *ADDRESS_COLUMNS, "amount"
    )
    inflows = _filter_external_inflows(
        enrich_side(payments, entity_lookup, "to", "inner"), entity_lookup
    )
    baseline_window = (
        Window.partitionBy("entity").orderBy("day").rowsBetween(-baseline_days, -1)
    )
    baseline = avg("inflow").over(baseline_window)
    has_variance = F.min("inflow").over(baseline_window) < F.max("inflow").over(
        baseline_window
    )
    z_score = when(
        has_variance,
        try_divide(
            col("inflow") - baseline, stddev_samp("inflow").over(baseline_window)
        ),
    )
    return (
        build_inflow_calendar(inflows, transfers)
        .select(
            "*",
            baseline.alias("baseline"),
            z_score.alias("z_score"),
            count("*").over(baseline_window).alias("known"),
        )
        .filter(col("known") == baseline_days)
        .drop("known")
        .withColumn("spike", coalesce(col("z_score") > threshold, lit(False)))
    )


def retention(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute weekly cohort retention for the unlabelled addresses that send USDT to each entity."""
    entity_lookup = entities(labels)
    senders = (
        enrich_side(
            get_payments(transfers).dropna(subset="from_address"),
            entity_lookup,
            "to",
            "inner",
        )
        .groupBy(col("to_entity").alias("entity"), "from_address")
        .agg(collect_set(trunc("block_timestamp", "week")).alias("weeks"))
    )
    weeks_later = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    return (
        exclude_members(senders, entity_lookup, "from")
        .select(
            "entity",
            array_min("weeks").alias("cohort_week"),
            explode("weeks").alias("week"),
        )
        .groupBy("entity", "cohort_week", weeks_later)
        .agg(count("*").alias("active"))
        .withColumn(
            "cohort_size",
            F.max("active").over(Window.partitionBy("entity", "cohort_week")),
        )
        .withColumn("retention", col("active") / col("cohort_size"))
    )
