"""Anomaly scoring of stablecoin transfers against each sender's history.

Each transfer is compared with a leave-one-out baseline of its sender's transfers, so an outlier cannot mask itself
by inflating the baseline. Short histories are smoothed towards a global prior from all senders. The score is the
sum of three surprisal components, measured in nats.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count_distinct,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    log,
    log1p,
    struct,
    var_pop,
    when,
)

from tidepeg.functions.assets import STABLECOINS
from tidepeg.models.training import PARAMETER_DECIMALS
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.labels import enrich_side, entities
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    TRANSFER_KEY,
    deduplicate_transfers,
    get_payments,
)
from tidepeg.scratch import Staged

# Weight of the global prior, as a number of pseudo-observations added to each sender's history.
_PRIOR_WEIGHT = 2.0
_TIME_BUCKETS_PER_DAY = 6
_MIN_SIZE_VARIANCE = 0.01


def score_transfers(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each stablecoin payment with its ``score``, the three components, and the largest as ``main_reason``.

    All addresses of an entity count as one counterparty, so paying a known exchange's new wallet is not anomalous.
    """
    payments = deduplicate_transfers(
        get_payments(transfers, STABLECOINS),
        "block_timestamp",
        "symbol",
        *ADDRESS_COLUMNS,
        "amount",
    )
    enriched_df = enrich_side(payments, entities(labels), "to").withColumns(
        {
            "size": log("amount"),
            "part_of_day": floor(
                hour("block_timestamp") * _TIME_BUCKETS_PER_DAY / 24
            ).cast("int"),
            "counterparty": coalesce("to_entity", "to_address", lit("")),
        }
    )
    bucket_counts = array(
        *[
            count_if(F.col("part_of_day") == bucket)
            for bucket in range(_TIME_BUCKETS_PER_DAY)
        ]
    )
    staged = Staged(
        enriched_df, mean=avg("size"), variance=var_pop("size"), timing=bucket_counts
    )
    centred_df = staged.frame.withColumn(
        "size", F.col("size") - lit(staged.metrics["mean"])
    )
    sender_stats = centred_df.groupBy("from_address").agg(
        (F.count("*") - 1).alias("others"),
        F.sum("size").alias("sizes"),
        F.sum(F.col("size") ** 2).alias("squares"),
        bucket_counts.alias("timing"),
        count_distinct("counterparty").alias("counterparties"),
    )
    pair_keys = ["from_address", "counterparty"]
    repeat_pairs = (
        centred_df.groupBy(*pair_keys)
        .agg(F.count("*").alias("uses"))
        .filter(F.col("uses") > 1)
    )
    timing_prior = lit(
        [count / max(staged.rows, 1) for count in staged.metrics["timing"]]
    )
    surprisals = {
        "size": _size_surprisal(lit(staged.metrics["variance"])),
        "timing": _timing_surprisal(timing_prior),
        "counterparty": _counterparty_surprisal(),
    }
    components = {name: F.col(f"{name}_surprise") for name in surprisals}
    score = F.round(sum(components.values()), PARAMETER_DECIMALS)
    top_component = greatest(
        *[
            struct(col.alias("nats"), lit(name).alias("name"))
            for name, col in components.items()
        ]
    )
    return (
        lookup_join(
            lookup_join(centred_df, repeat_pairs, pair_keys),
            sender_stats,
            ["from_address"],
        )
        .fillna(0, ["others"])
        .select(
            *TRANSFER_KEY,
            "block_timestamp",
            "symbol",
            *ADDRESS_COLUMNS,
            "to_entity",
            "amount",
            *[
                F.round(col, PARAMETER_DECIMALS).alias(f"{name}_surprise")
                for name, col in surprisals.items()
            ],
        )
        .withColumns(
            {"score": score, "main_reason": when(score > 0, top_component["name"])}
        )
    )


def _smoothed_mean(leave_one_out_sum: Column, prior: Column | float) -> Column:
    """Return the sender's leave-one-out mean, smoothed towards ``prior``. Unknown senders fall back to the prior."""
    return (coalesce(leave_one_out_sum, lit(0.0)) + _PRIOR_WEIGHT * prior) / (
        F.col("others") + _PRIOR_WEIGHT
    )


def _size_surprisal(prior_variance: Column) -> Column:
    """Score the centred log amount under a Student's t-distribution, which has heavier tails for short histories."""
    log_amount = F.col("size")
    dof = F.col("others") + _PRIOR_WEIGHT
    mean = _smoothed_mean(F.col("sizes") - log_amount, 0.0)
    variance = (
        _smoothed_mean(F.col("squares") - log_amount**2, prior_variance) - mean**2
    )
    squared_z = (log_amount - mean) ** 2 / greatest(variance, lit(_MIN_SIZE_VARIANCE))
    return (dof + 1) / 2 * log1p(squared_z / dof)


def _timing_surprisal(timing_prior: Column) -> Column:
    """Score how rare the time-of-day bucket is for the sender, relative to a uniform distribution."""
    probability = _smoothed_mean(
        get("timing", "part_of_day") - 1, get(timing_prior, "part_of_day")
    )
    return greatest(-log(probability * _TIME_BUCKETS_PER_DAY), lit(0.0))


def _counterparty_surprisal() -> Column:
    """Score a one-time counterparty by how rarely the sender pays new ones. Repeat counterparties score 0."""
    surprisal = when(
        F.col("uses").isNull(), log((F.col("others") + 1) / F.col("counterparties"))
    )
    return coalesce(surprisal, lit(0.0))
