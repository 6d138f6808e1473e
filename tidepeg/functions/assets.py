"""Tracked currencies and helpers for parsing market symbols."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

# The fiat currencies and dollar stablecoins that are tracked by default.
FIAT_CURRENCIES = (
    "USD",
    "EUR",
    "RUB",
    "TRY",
    "JPY",
    "GBP",
    "AUD",
    "CAD",
    "CHF",
    "ZAR",
    "MXN",
    "SGD",
    "HKD",
)
STABLECOINS = ("USDT", "USDC", "BUSD", "TUSD", "DAI", "GUSD", "USDP")
USDT = "USDT"

# Tokens are minted from this address and burned by sending them to it.
ZERO_ADDRESS = "0x" + "0" * 40


def is_fiat_stable(
    symbol: Column,
    fiats: Sequence[str] = FIAT_CURRENCIES,
    stablecoins: Sequence[str] = STABLECOINS,
) -> Column:
    """Check whether a symbol exactly matches a fiat/stablecoin or stablecoin/fiat pair.

    Valid pairs are enumerated instead of splitting the symbol, to allow predicate pushdown to the file scan.
    """
    pairs = [*product(fiats, stablecoins), *product(stablecoins, fiats)]
    return symbol.isin([f"{base}/{quote}" for base, quote in pairs])


def base_asset(symbol: Column) -> Column:
    """Extract the base asset (before the slash), in which volume is denominated."""
    return substring_index(symbol, "/", 1)


def quote_asset(symbol: Column) -> Column:
    """Extract the quote asset (after the slash), in which the price is denominated."""
    return substring_index(symbol, "/", -1)
