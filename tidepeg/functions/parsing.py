"""Strict string parsers that return null for malformed input.

Spark's casts are lenient: they read ``1d`` as a number and ``2024-05`` as a date. Each parser therefore validates
the format with a regex first and relies on the cast only for calendar validation and value conversion.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_NUMBER_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MINUTE_PATTERN = r"[0-9]{2}:[0-9]{2}"
_SECOND_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_UTC_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a finite double. Missing-value markers such as ``.``, ``NaN`` and ``n/a`` become null."""
    number = _cast_if_matches(text, _NUMBER_PATTERN, "double")
    return when(F.abs(number) < math.inf, number)


def parse_bigint(text: Column) -> Column:
    """Parse a bigint from digits with an optional sign."""
    return _cast_if_matches(text, r"[+-]?[0-9]+", "bigint")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in the exact format ``yyyy-MM-dd``."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_minute_timestamp(text: Column) -> Column:
    """Parse a valid UTC timestamp in the exact format ``yyyy-MM-dd HH:mm``."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_MINUTE_PATTERN}", "timestamp")


def parse_second_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp, assuming UTC unless an offset follows."""
    return _cast_if_matches(
        text, f"{_DATE_PATTERN} {_SECOND_PATTERN}{_UTC_OFFSET_PATTERN}", "timestamp"
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse like ``parse_second_timestamp``, but also accept a ``T`` separator and fractional seconds."""
    return _cast_if_matches(
        text,
        rf"{_DATE_PATTERN}[ T]{_SECOND_PATTERN}(\.[0-9]+)?{_UTC_OFFSET_PATTERN}",
        "timestamp",
    )
