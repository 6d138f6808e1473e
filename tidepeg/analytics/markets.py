"""Analyses of exchange trades, candles and listings.

Per-market windows run after candles are deduplicated to one per hour, so partition size is bounded by the date range.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_trunc,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    timestamp_add,
    timestamp_diff,
    timestamp_millis,
    to_date,
    try_divide,
    unix_micros,
    when,
)

from tidepeg.functions.assets import STABLECOINS
from tidepeg.functions.numbers import total
from tidepeg.functions.times import DAY, HOUR, MICROSECOND
from tidepeg.operators.asof import forward_fill_by_key
from tidepeg.operators.bars import (
    MARKET_KEY,
    get_latest_candles,
    clean_trades,
    get_traded_candles,
)
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.ordering import number_rows
from tidepeg.operators.pairs import filter_fiat_stable_markets
from tidepeg.scratch import materialize

_SNAPSHOTS_PER_BLOCK = 100_000


def _aggregate_daily_quantities(candles: DataFrame) -> DataFrame:
    """Sum stablecoin and fiat volume per day, exchange and pair, regardless of which asset is the base."""
    base_volume = col("volume")
    quote_volume = col("volume") * col("close")
    return (
        filter_fiat_stable_markets(get_traded_candles(candles))
        .groupBy(to_date("date").alias("day"), "fiat", "stablecoin", "exchange")
        .agg(
            F.sum(when(col("coin_first"), base_volume).otherwise(quote_volume)).alias(
                "stable_volume"
            ),
            F.sum(when(col("coin_first"), quote_volume).otherwise(base_volume)).alias(
                "fiat_volume"
            ),
        )
    )


def compute_fiat_stable_volume(candles: DataFrame) -> DataFrame:
    """Compute the daily volumes of each fiat/stablecoin pair and its exchange rate in fiat per coin."""
    stable_volume = F.sum("stable_volume")
    fiat_volume = F.sum("fiat_volume")
    return (
        _aggregate_daily_quantities(candles)
        .groupBy("day", "fiat", "stablecoin")
        .agg(
            stable_volume.alias("stable_volume"),
            fiat_volume.alias("fiat_volume"),
            try_divide(fiat_volume, stable_volume).alias("rate"),
            count("*").alias("exchanges"),
        )
    )


def compute_market_share_and_premium(candles: DataFrame) -> DataFrame:
    """Compute each exchange's daily market share and premium over the mean rate per fiat/stablecoin pair."""
    daily_pair_key = ["day", "fiat", "stablecoin"]
    exchange_volumes = materialize(_aggregate_daily_quantities(candles))
    pair_totals = exchange_volumes.groupBy(*daily_pair_key).agg(
        F.sum("stable_volume").alias("all_coins"),
        try_divide(F.sum("fiat_volume"), F.sum("stable_volume")).alias("mean_rate"),
    )
    rate = try_divide("fiat_volume", "stable_volume")
    return lookup_join(exchange_volumes, pair_totals, daily_pair_key).select(
        *daily_pair_key,
        "exchange",
        "stable_volume",
        try_divide("stable_volume", "all_coins").alias("share"),
        rate.alias("rate"),
        (10_000 * (try_divide(rate, "mean_rate") - 1)).alias("premium_bps"),
    )


def compute_net_buying(trades: DataFrame) -> DataFrame:
    """Sum daily stablecoin buy and sell volume per fiat currency. Sides are swapped when fiat is the base asset."""
    is_coin_base = col("coin_first")
    side = col("side")
    coin_amount = when(is_coin_base, col("amount")).otherwise(
        col("amount") * col("price")
    )
    is_coin_buy = when(side.isin("buy", "sell"), (side == "buy") == is_coin_base)
    return (
        filter_fiat_stable_markets(clean_trades(trades, "side"))
        .filter((col("price") > 0) & (col("amount") > 0))
        .groupBy(to_date("traded_at").alias("day"), "fiat", "stablecoin")
        .agg(
            total(coin_amount, is_coin_buy).alias("bought"),
            total(coin_amount, ~is_coin_buy).alias("sold"),
            total(coin_amount, is_coin_buy.isNull()).alias("unknown_side"),
        )
        .withColumn("buy_share", try_divide("bought", col("bought") + col("sold")))
    )


def compute_price_gaps(candles: DataFrame) -> DataFrame:
    """Compare the lowest- and highest-priced exchanges per symbol and hour, breaking ties by ascending name."""
    low, high = F.min("close"), F.max("close")
    return (
        get_traded_candles(candles)
        .groupBy("symbol", "date")
        .agg(
            count("*").alias("exchanges"),
            F.min(struct("close", "exchange"))["exchange"].alias("low_exchange"),
            low.alias("low_close"),
            F.min(struct(-col("close"), "exchange"))["exchange"].alias("high_exchange"),
            high.alias("high_close"),
            (10_000 * (high - low) / low).alias("gap_bps"),
        )
        .filter(col("exchanges") > 1)
    )


def detect_depegs(
    candles: DataFrame,
    band: tuple[float, float] = (0.995, 1.005),
    stablecoins: Sequence[str] = STABLECOINS,
) -> DataFrame:
    """Find runs of consecutive hours in which a stablecoin's USD market closed outside ``band``."""
    is_usd_market = col("symbol").isin([f"{coin}/USD" for coin in stablecoins])
    # Gaps and islands: the hour minus the row number is constant within a run of consecutive hours.
    run_id = timestamp_add(
        "HOUR",
        -row_number().over(Window.partitionBy(*MARKET_KEY).orderBy("date")),
        col("date"),
    )
    return (
        get_traded_candles(candles)
        .filter(is_usd_market & ~col("close").between(*band))
        .withColumn("run", run_id)
        .groupBy(*MARKET_KEY, "run")
        .agg(
            F.min("date").alias("first_hour"),
            F.max("date").alias("last_hour"),
            count("*").alias("hours"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
            F.sum("volume").alias("volume"),
        )
        .drop("run")
    )


def compute_rolling_vwap(candles: DataFrame, span: timedelta = DAY) -> DataFrame:
    """Compute each market's volume and volume-weighted close over the trailing ``span`` ending at each candle."""
    rolling_window = (
        Window.partitionBy(*MARKET_KEY)
        .orderBy("start")
        .rangeBetween(1 - span // MICROSECOND, Window.currentRow)
    )
    volume = F.sum("volume").over(rolling_window)
    vwap = F.sum(col("volume") * col("close")).over(rolling_window) / volume
    # Floating-point rounding can push the mean of equal prices just outside their range.
    clamped_vwap = least(
        greatest(vwap, F.min("close").over(rolling_window)),
        F.max("close").over(rolling_window),
    )
    return (
        get_traded_candles(candles)
        .withColumn("start", unix_micros("date"))
        .select(
            *MARKET_KEY,
            "date",
            count("*").over(rolling_window).alias("candles"),
            volume.alias("volume_24h"),
            clamped_vwap.alias("vwap_24h"),
        )
    )


def find_candle_gaps(candles: DataFrame) -> DataFrame:
    """Find missing hours between each market's first and last candle, as ``[gap_start, gap_end)`` intervals."""
    previous_hour = lag("gap_end").over(
        Window.partitionBy(*MARKET_KEY).orderBy("gap_end")
    )
    return (
        candles.select(*MARKET_KEY, timestamp_millis("timestamp").alias("gap_end"))
        .distinct()
        .select(*MARKET_KEY, (previous_hour + lit(HOUR)).alias("gap_start"), "gap_end")
        .filter(col("gap_start") < col("gap_end"))
        .withColumn("missing_hours", timestamp_diff("HOUR", "gap_start", "gap_end"))
    )


def reconcile_trades(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Reconcile captured trades against hourly candles, reporting volume coverage and out-of-range prices."""
    hourly_candles = get_latest_candles(candles).select(
        *MARKET_KEY,
        "date",
        "low",
        "high",
        col("volume").alias("candle_volume"),
        lit(True).alias("has_candle"),
    )
    cleaned_trades = clean_trades(trades).withColumn(
        "date", date_trunc("hour", "traded_at")
    )
    trade_volume = F.sum("amount")
    candle_volume = F.max("candle_volume")
    return (
        lookup_join(cleaned_trades, hourly_candles, [*MARKET_KEY, "date"])
        .groupBy(*MARKET_KEY, "date")
        .agg(
            count("*").alias("trade_count"),
            trade_volume.alias("trade_volume"),
            (count("has_candle") > 0).alias("has_candle"),
            candle_volume.alias("candle_volume"),
            when(candle_volume > 0, trade_volume / candle_volume).alias("coverage"),
            count_if((col("price") < col("low")) | (col("price") > col("high"))).alias(
                "outside_range"
            ),
        )
    )


def build_listing_history(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which an exchange listed a symbol.

    ``snapshots`` has ``exchange``, ``landed_at``, ``file_id`` and the array ``symbols``. Each snapshot is diffed
    against the previous one and only the changes are exploded, so a symbol that stays listed adds no rows.
    """
    numbered = number_rows(snapshots, ["exchange", "landed_at", "file_id"], "number")
    previous = numbered.select(
        "exchange", (col("number") + 1).alias("number"), col("symbols").alias("before")
    )
    current_symbols = coalesce("symbols", array())
    previous_symbols = coalesce("before", array())
    added = array_except(current_symbols, previous_symbols)
    removed = array_except(previous_symbols, current_symbols)
    listing = when(
        col("place") < col("added"), struct("number", "file_id", "landed_at")
    )
    # The full join adds an empty snapshot after each exchange's last one, which closes the runs that are still open.
    changes = (
        numbered.join(previous, ["exchange", "number"], "full")
        .withColumn("added", size(added))
        .select("*", posexplode(concat(added, removed)).alias("place", "symbol"))
        .select("exchange", "symbol", "number", "landed_at", listing.alias("listing"))
    )
    return (
        forward_fill_by_key(
            changes, MARKET_KEY, "number", "listing", _SNAPSHOTS_PER_BLOCK
        )
        .select(
            *MARKET_KEY,
            col("listing.file_id").alias("first_file_id"),
            col("listing.landed_at").alias("listed_at"),
            col("landed_at").alias("delisted_at"),
            (col("number") - col("listing.number")).alias("snapshots"),
        )
        .filter(col("snapshots") > 0)
    )
