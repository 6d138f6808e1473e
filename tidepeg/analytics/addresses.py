"""On-chain activity metrics per address and per coin."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    timestamp_micros,
    try_divide,
    unix_micros,
)

from tidepeg.functions.assets import STABLECOINS, ZERO_ADDRESS
from tidepeg.functions.numbers import total, varies
from tidepeg.functions.times import DAY, seconds_between
from tidepeg.operators.asof import asof_join
from tidepeg.operators.flow_requests import parse_flow_requests
from tidepeg.operators.joins import lookup_join, period_join
from tidepeg.operators.transfers import (
    ADDRESS_COLUMNS,
    TRANSFER_KEY,
    filter_distinct_parties,
    deduplicate_transfers,
    to_decimal_amounts,
    explode_legs,
    get_payments,
    transfer_day,
)
from tidepeg.scratch import materialize


def _cumulative_daily_window(partition_col: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def compute_daily_balances(transfers: DataFrame) -> DataFrame:
    """Compute exact USDT received and sent per address and active day, with a running balance starting from 0."""
    payments = deduplicate_transfers(
        to_decimal_amounts(get_payments(transfers)),
        transfer_day(),
        *ADDRESS_COLUMNS,
        "amount",
    )
    return (
        explode_legs(payments)
        .groupBy(col("party").alias("address"), "day")
        .agg(
            total("amount", ~col("outgoing")).alias("received"),
            total("amount", col("outgoing")).alias("sent"),
        )
        .withColumn(
            "balance",
            F.sum(col("received") - col("sent")).over(
                _cumulative_daily_window("address")
            ),
        )
    )


def compute_supply_change(
    transfers: DataFrame, symbols: Sequence[str] = STABLECOINS
) -> DataFrame:
    """Compute exact minted and burned amounts per coin and day, with the cumulative supply change."""
    is_mint = col("from_address") == ZERO_ADDRESS
    is_burn = col("to_address") == ZERO_ADDRESS
    supply_events = to_decimal_amounts(get_payments(transfers, symbols)).filter(
        is_mint | is_burn
    )
    return (
        deduplicate_transfers(
            supply_events,
            "symbol",
            transfer_day(),
            "amount",
            is_mint.alias("mint"),
            is_burn.alias("burn"),
        )
        .groupBy("symbol", "day")
        .agg(
            total("amount", col("mint")).alias("minted"),
            total("amount", col("burn")).alias("burned"),
        )
        .withColumn(
            "cumulative_change",
            F.sum(col("minted") - col("burned")).over(
                _cumulative_daily_window("symbol")
            ),
        )
    )


def find_round_trips(transfers: DataFrame, max_delay: timedelta = DAY) -> DataFrame:
    """Return USDT transfers followed by a reverse transfer within ``max_delay``, each with its earliest match.

    Most address pairs only transfer in one direction, so those pairs are filtered out before the as-of join.
    """
    payments = filter_distinct_parties(get_payments(transfers)).withColumns(
        {"low": least(*ADDRESS_COLUMNS), "high": greatest(*ADDRESS_COLUMNS)}
    )
    bidirectional_pairs = (
        payments.groupBy("low", "high")
        .agg(varies(col("from_address") == col("low")).alias("both"))
        .filter("both")
    )
    bidirectional_payments = lookup_join(
        payments, bidirectional_pairs, ["low", "high"], "left_semi"
    )
    candidates = materialize(
        deduplicate_transfers(
            bidirectional_payments, *ADDRESS_COLUMNS, "amount", "block_timestamp"
        )
    )
    reverse_transfers = candidates.select(
        col("to_address").alias("from_address"),
        col("from_address").alias("to_address"),
        col("block_timestamp").alias("returned_at"),
        *[col(name).alias(f"return_{name}") for name in (*TRANSFER_KEY, "amount")],
    )
    delay = seconds_between("block_timestamp", "returned_at").alias("delay_seconds")
    return (
        asof_join(
            candidates,
            reverse_transfers,
            ADDRESS_COLUMNS,
            "block_timestamp",
            "returned_at",
            "after",
        )
        .filter(col("returned_at") <= col("block_timestamp") + lit(max_delay))
        .select(
            *TRANSFER_KEY,
            *ADDRESS_COLUMNS,
            "amount",
            "return_tx_hash",
            "return_amount",
            delay,
        )
    )


def compare_periods(raw_requests: DataFrame, transfers: DataFrame) -> DataFrame:
    """Compare USDT activity in each requested period with the preceding period of the same length."""
    event_time = col("block_timestamp")
    start = col("start_ts")
    end = col("end_ts")
    requests = parse_flow_requests(raw_requests).filter(start < end)
    payments = deduplicate_transfers(
        get_payments(transfers), event_time, "from_address", "amount"
    )
    period_totals = (
        period_join(
            payments,
            requests,
            event_time,
            timestamp_micros(2 * unix_micros(start) - unix_micros(end)),
            end,
        )
        .groupBy("request_id", (event_time < start).alias("prior"))
        .agg(
            count("*").alias("transfers"),
            F.sum("amount").alias("volume"),
            count_distinct("from_address").alias("senders"),
        )
    )
    metrics = {
        prefix + name: total(name, col("prior") == is_prior)
        for prefix, is_prior in (("", False), ("prior_", True))
        for name in ("transfers", "volume", "senders")
    }
    pivoted_totals = period_totals.groupBy("request_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )
    return (
        requests.select("request_id", "label")
        .join(pivoted_totals, "request_id", "left")
        .fillna(0, list(metrics))
        .withColumn("volume_ratio", try_divide("volume", "prior_volume"))
    )
