"""Data quality checks on the source feeds: invalid files, late arrivals, revisions and lookalike tokens."""

from collections.abc import Sequence
from datetime import timedelta
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    struct,
    to_date,
    transform,
    translate,
    trim,
    unix_micros,
    upper,
    when,
)

from tidepeg.functions.assets import STABLECOINS
from tidepeg.functions.times import HOUR, seconds_between
from tidepeg.operators.series import parse_observations
from tidepeg.operators.transfers import (
    TRANSFER_KEY,
    deduplicate_transfers,
    transfer_day,
)
from tidepeg.sources.landed import get_file_rejection_reason

# Map homoglyphs (Cyrillic, Greek and full-width capitals, and currency signs) to the Latin letters they resemble.
_CYRILLIC = dict(zip("АВЕЅІЈКМНОРСТУХ", "ABESIJKMHOPCTYX", strict=True))
_GREEK = dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX", strict=True))
_FULL_WIDTH = {chr(ord(letter) + 0xFEE0): letter for letter in ascii_uppercase}
CONFUSABLES = _CYRILLIC | _GREEK | _FULL_WIDTH | {"₮": "T", "₿": "B"}


def summarize_landing_outcomes(files: DataFrame) -> DataFrame:
    """Count landed files by kind (including unknown kinds), day and outcome: usable or the rejection reason."""
    outcome = coalesce(get_file_rejection_reason(), lit("usable")).alias("outcome")
    return files.groupBy("kind", to_date("landed_at").alias("day"), outcome).agg(
        count("*").alias("files")
    )


def compute_arrival_lag(
    transfers: DataFrame, late_after: timedelta = HOUR
) -> DataFrame:
    """Count late and duplicate transfers per day, and report when each day's data was complete.

    The maximum lag indicates how long a day must accept late data, and the watermark delay a stream needs.
    """
    lag_seconds = seconds_between("block_timestamp", "inserted_at")
    return (
        transfers.groupBy(*TRANSFER_KEY, "block_timestamp")
        .agg(
            F.min("inserted_at").alias("inserted_at"), (count("*") - 1).alias("repeats")
        )
        .groupBy(transfer_day())
        .agg(
            count("*").alias("transfers"),
            F.sum("repeats").alias("repeats"),
            count_if(lag_seconds > late_after.total_seconds()).alias("late"),
            F.max(lag_seconds).alias("longest_lag_seconds"),
            F.max("inserted_at").alias("complete_at"),
        )
    )


def summarize_revisions(observations: DataFrame) -> DataFrame:
    """Summarize revision count and size per series, comparing each date's first and latest fetched values."""
    value = col("value")
    first_value, latest_value = (
        F.max(struct(sort_key, value))["value"]
        for sort_key in (-unix_micros("fetched_at"), "fetched_at")
    )
    return (
        parse_observations(observations)
        .dropna(subset="value")
        .groupBy("series_id", "date")
        .agg(
            when(latest_value != first_value, latest_value - first_value).alias(
                "revision"
            )
        )
        .groupBy("series_id")
        .agg(
            count("*").alias("dates"),
            count("revision").alias("revised_dates"),
            avg("revision").alias("mean_revision"),
            F.max(F.abs("revision")).alias("largest_revision"),
        )
    )


def find_lookalike_tokens(
    transfers: DataFrame, stablecoins: Sequence[str] = STABLECOINS
) -> DataFrame:
    """Find token symbols that imitate a stablecoin, with their transfer and receiver counts.

    Symbols are normalised by uppercasing, removing invisible characters and mapping homoglyphs to Latin letters.
    ``imitates`` is the matched coin and ``likeness`` is the first matching rule: ``looks_equal`` (exact match),
    ``names_coin`` (whole word) or ``one_edit`` (edit distance 1; a weak signal, skipped for three-letter coins).
    """
    visible_symbol = regexp_replace(upper("symbol"), r"[\p{Cf}\p{Mn}]", "")
    normalised_symbol = trim(
        translate(visible_symbol, "".join(CONFUSABLES), "".join(CONFUSABLES.values()))
    )

    def match_stablecoin(symbol: Column) -> Column:
        rules = [("looks_equal", coin, symbol == coin) for coin in stablecoins]
        rules += [
            ("names_coin", coin, symbol.rlike(f"(^|[^A-Z]){coin}([^A-Z]|$)"))
            for coin in stablecoins
        ]
        rules += [
            ("one_edit", c, levenshtein(symbol, lit(c), threshold=1) >= 0)
            for c in stablecoins
            if len(c) > 3
        ]
        return coalesce(
            *[
                when(condition, lit([coin, match_type]))
                for match_type, coin, condition in rules
            ]
        )

    match = transform(array(normalised_symbol), match_stablecoin)[0]
    lookalike_transfers = transfers.filter(
        ~col("symbol").isin(*stablecoins) & match.isNotNull()
    )
    return (
        deduplicate_transfers(
            lookalike_transfers, "symbol", "to_address", "block_timestamp"
        )
        .groupBy("symbol")
        .agg(
            match[0].alias("imitates"),
            match[1].alias("likeness"),
            count("*").alias("transfers"),
            count_distinct(lower("to_address")).alias("receivers"),
            F.min("block_timestamp").alias("first_seen"),
            F.max("block_timestamp").alias("last_seen"),
        )
    )
