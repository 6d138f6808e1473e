"""Rounding helpers and aggregates that safely handle empty or constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    covar_pop,
    lit,
    rint,
    stddev_pop,
    try_divide,
    when,
)


def round_half_even(column: Column, decimals: int) -> Column:
    """Round as NumPy does, by scaling the binary value. ``bround`` uses the decimal representation and can differ."""
    return rint(column * 10**decimals) / 10**decimals


def total(column: Column | str, condition: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``condition``. Return 0 instead of null if there are no values."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(column if condition is None else when(condition, column)), lit(0)
    )


def varies(column: Column | str) -> Column:
    """Check whether a group has multiple distinct values, avoiding the floating-point error of a variance test."""
    return F.min(column) < F.max(column)


def correlation(x: Column | str, y: Column | str) -> Column:
    """Compute the Pearson correlation of two columns that are null on the same rows; null if either is constant."""
    return when(
        varies(x) & varies(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )
