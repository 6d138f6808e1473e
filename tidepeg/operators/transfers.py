"""Filtering and deduplication of token transfers."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, least, lit, lower, stack, to_date, trunc

from tidepeg.functions.assets import USDT
from tidepeg.functions.numbers import total
from tidepeg.functions.times import chunk_number, chunk_start, timestamp_literal
from tidepeg.operators.ordering import number_rows

TRANSFER_KEY = ("tx_hash", "event_index")
ADDRESS_COLUMNS = ("from_address", "to_address")

# Amounts at or above this threshold are spam and would overflow the decimal type used for exact sums.
_SPAM_AMOUNT_THRESHOLD = 1e15
_AMOUNT_DECIMAL_TYPE = "decimal(28,6)"


def transfer_day() -> Column:
    """Return the transfer's UTC date as ``day``."""
    return to_date("block_timestamp").alias("day")


def transfer_month() -> Column:
    """Return the first day of the transfer's UTC month as ``month``."""
    return trunc("block_timestamp", "month").alias("month")


def filter_by_token(transfers: DataFrame, symbol: str = USDT) -> DataFrame:
    """Filter transfers to one token. The match is exact because look-alike symbols belong to other tokens."""
    return transfers.filter(col("symbol") == symbol)


def filter_by_period(transfers: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Filter to rows with ``block_timestamp`` between ``start`` and ``end``, inclusive."""
    return transfers.filter(
        col("block_timestamp").between(timestamp_literal(start), timestamp_literal(end))
    )


def get_payments(transfers: DataFrame, symbols: Sequence[str] = (USDT,)) -> DataFrame:
    """Return positive-amount transfers of the given tokens, with addresses lowercased.

    Duplicates are not removed: many analyses are unaffected by them and can skip that shuffle, while the others
    call ``deduplicate_transfers`` after filtering.
    """
    return transfers.filter(
        col("symbol").isin(*symbols) & (col("amount") > 0)
    ).withColumns(
        {"from_address": lower("from_address"), "to_address": lower("to_address")}
    )


def to_decimal_amounts(transfers: DataFrame) -> DataFrame:
    """Drop spam transfers and cast amounts to decimals with scale 6, so sums do not depend on row order."""
    return transfers.filter(col("amount") < _SPAM_AMOUNT_THRESHOLD).withColumn(
        "amount", col("amount").cast(_AMOUNT_DECIMAL_TYPE)
    )


def filter_distinct_parties(transfers: DataFrame) -> DataFrame:
    """Drop self-transfers and transfers with a null address."""
    return transfers.filter(col("from_address") != col("to_address"))


def deduplicate_transfers(transfers: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the transfer key and the given columns, and drop duplicates.

    Rows that share a key are exact duplicates, so ``distinct`` is equivalent to keeping one row per key. It runs as
    a hash aggregate, whereas picking string columns per key would require a sort aggregate.
    """
    return transfers.select(*TRANSFER_KEY, *columns).distinct()


def explode_legs(
    transfers: DataFrame,
    sender_column: str = "from_address",
    receiver_column: str = "to_address",
) -> DataFrame:
    """Explode each transfer into sender and receiver legs with ``party``, ``counterparty`` and ``outgoing`` columns.

    Legs with a null ``party`` are dropped.
    """
    legs = stack(
        lit(2),
        sender_column,
        receiver_column,
        lit(True),
        receiver_column,
        sender_column,
        lit(False),
    )
    return (
        transfers.select("*", legs.alias("party", "counterparty", "outgoing"))
        .filter(col("party").isNotNull())
        .drop(sender_column, receiver_column)
    )


def compute_chunk_totals(
    transfers: DataFrame, start: datetime, end: datetime, chunk_duration: timedelta
) -> DataFrame:
    """Compute the bounds, row count and total amount of each non-empty chunk. A zero-length period has no chunks."""
    start_ts = timestamp_literal(start)
    end_ts = timestamp_literal(end)
    chunk_no = col("chunk_no")
    return (
        filter_by_period(transfers, start, end)
        .filter(start_ts < end_ts)
        .groupBy(
            chunk_number(
                col("block_timestamp"), start_ts, end_ts, chunk_duration
            ).alias("chunk_no")
        )
        .agg(count("*").alias("row_count"), total("amount").alias("usdt_amount"))
        .select(
            chunk_no,
            chunk_start(chunk_no, start_ts, chunk_duration).alias("chunk_start"),
            least(chunk_start(chunk_no + 1, start_ts, chunk_duration), end_ts).alias(
                "chunk_end"
            ),
            "row_count",
            "usdt_amount",
        )
    )


def number_by_time(transfers: DataFrame) -> DataFrame:
    """Assign each transfer a global 1-based ``position``, ordered by timestamp and transaction hash."""
    transfer_log = transfers.select(
        col("block_timestamp").alias("date"),
        "tx_hash",
        "from_address",
        "to_address",
        col("amount").alias("usdt_amount"),
    )
    return number_rows(transfer_log, ["date", "tx_hash"], "position")
