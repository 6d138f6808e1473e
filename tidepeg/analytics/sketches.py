"""Approximate aggregates. Fixed-size sketches are built per task and merged, so no task needs a whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    lower,
    percentile_approx,
    sequence,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    xxhash64,
)

from tidepeg.functions.assets import STABLECOINS
from tidepeg.operators.labels import (
    enrich_side,
    entities,
    filter_exchange_labels,
    fill_unlabelled,
)
from tidepeg.operators.ordering import number_rows
from tidepeg.operators.transfers import (
    deduplicate_transfers,
    explode_legs,
    get_payments,
    transfer_day,
    transfer_month,
)
from tidepeg.session import get_fixed_partition_count

# Base-2 logarithm of a sketch's size. It gives distinct counts a standard error of about 0.8%.
_PRECISION = 14
_MERGE_GROUPS = 256


def _merge_salt() -> Column:
    """Return a salt for merging sketches in two stages, so that no single task receives one from every input task."""
    return spark_partition_id() % _MERGE_GROUPS


def estimate_active_addresses(
    transfers: DataFrame, symbols: Sequence[str] = STABLECOINS
) -> DataFrame:
    """Estimate the distinct addresses that sent or received each coin per day, per month and overall.

    Monthly and overall counts are unions of the daily HyperLogLog sketches. Duplicate rows do not affect a sketch.
    """
    periods = array(
        date_format("day", "yyyy-MM-dd"), date_format("day", "yyyy-MM"), lit("all")
    )
    return (
        explode_legs(get_payments(transfers, symbols))
        .groupBy("symbol", transfer_day())
        .agg(hll_sketch_agg(xxhash64("party"), _PRECISION).alias("sketch"))
        .withColumn("period", explode(periods))
        .groupBy("symbol", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"))
    )


def estimate_amount_quantiles(
    transfers: DataFrame, labels: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the USDT amounts received per entity and month, with a rank error of at most 0.05%."""
    payments = deduplicate_transfers(
        get_payments(transfers), transfer_month(), "to_address", "amount"
    )
    quantiles = percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], 2_000
    )
    return (
        enrich_side(payments, entities(labels), "to")
        .groupBy(fill_unlabelled("to_entity").alias("entity"), "month")
        .agg(
            count("*").alias("transfers"),
            *[
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def find_frequent_receivers(
    transfers: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find all addresses that receive at least ``min_share`` of rows, with no false positives below half that share.

    The frequent-items sketch is sized to keep its error below a tenth of ``min_share``.
    """
    max_items_tracked = int(40 / min_share)
    return (
        transfers.dropna(subset="to_address")
        .select(lower("to_address").alias("address"), _merge_salt().alias("part"))
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(address, {max_items_tracked})").alias(
                "sketch"
            ),
            count("*").alias("rows"),
        )
        # Group by a constant so empty input returns no rows. A global aggregate would fail with no sketch to combine.
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("rows").alias("rows"),
        )
        .select(
            "rows", inline(expr(f"approx_top_k_estimate(sketch, {int(2 / min_share)})"))
        )
        .filter(col("count") >= 0.75 * min_share * col("rows"))
        .select(col("item").alias("address"), col("count").alias("transfers"))
    )


def estimate_exchange_user_overlap(
    transfers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Estimate the intersection and union sizes of the USDT senders for each pair of exchanges.

    To avoid a user-level self-join, each exchange is aggregated to one theta sketch and sketches are combined pairwise.
    """
    payments = (
        get_payments(transfers)
        .dropna(subset="from_address")
        .withColumn("user", xxhash64("from_address"))
    )
    user_sketches = (
        enrich_side(payments, entities(filter_exchange_labels(labels)), "to", "inner")
        .withColumn("part", _merge_salt())
        .groupBy("to_entity", "part")
        .agg(theta_sketch_agg("user", _PRECISION).alias("users"))
        .groupBy("to_entity")
        .agg(theta_union_agg("users", _PRECISION).alias("users"))
    )
    numbered = number_rows(user_sketches, ["to_entity"], "number")
    sketches_a = numbered.toDF("number_a", "exchange_a", "users_a")
    sketches_b = numbered.filter(col("number") > 1).toDF(
        "number_b", "exchange_b", "users_b"
    )
    union_size = theta_sketch_estimate(theta_union("users_a", "users_b", _PRECISION))
    intersection_size = least(
        theta_sketch_estimate(theta_intersection("users_a", "users_b")), union_size
    )
    return (
        sketches_b.repartition(
            get_fixed_partition_count(transfers.sparkSession), "number_b"
        )
        .withColumn("number_a", explode(sequence(lit(1), col("number_b") - 1)))
        .join(sketches_a, "number_a")
        .select(
            "exchange_a",
            "exchange_b",
            intersection_size.alias("shared_users"),
            union_size.alias("combined_users"),
        )
    )
