"""Helpers for UTC timestamps and for splitting time ranges into chunks."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    least,
    lit,
    timestamp_diff,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    when,
)

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SECOND_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Inclusive epoch-millisecond bounds of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC regardless of the system time zone."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def timestamp_literal(moment: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return lit(as_utc(moment))


def from_epoch_millis(millis: Column) -> Column:
    """Convert untrusted epoch milliseconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(
        millis.between(*_EPOCH_MILLIS_RANGE),
        timestamp_millis(millis.try_cast("bigint")),
    )


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the number of whole seconds from one timestamp column to another."""
    return timestamp_diff("SECOND", start_col, end_col)


def chunk_number(
    timestamp: Column, start: Column, end: Column, chunk_size: timedelta
) -> Column:
    """Return a timestamp's zero-based chunk index, splitting the range into ``chunk_size`` intervals from ``start``.

    Chunks are start-inclusive and end-exclusive, except that the last one also includes ``end``. A timestamp on a
    boundary therefore belongs to exactly one chunk.
    """
    elapsed_micros = least(unix_micros(timestamp), unix_micros(end) - 1) - unix_micros(
        start
    )
    return call_function("div", elapsed_micros, lit(chunk_size // MICROSECOND))


def chunk_start(chunk_index: Column, start: Column, chunk_size: timedelta) -> Column:
    """Return the start timestamp of the chunk at the given index."""
    return timestamp_micros(
        unix_micros(start) + chunk_index * (chunk_size // MICROSECOND)
    )
