"""Queries for trading pair searches, market history loads and candle table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis

from tidepeg import Inputs, Warehouse
from tidepeg.functions.times import HOUR
from tidepeg.operators.bars import OHLCV, summarise_requests, build_trade_bars
from tidepeg.operators.pairs import resolve_requests, get_search_outcomes, search_pairs
from tidepeg.plans import markets
from tidepeg.plans.revisions import candle_table, upsert_candles
from tidepeg.queries.fragments import (
    FIAT_STABLE_SYMBOLS_CTE,
    LATEST_CANDLES_CTE,
    CLEAN_TRADES_CTE,
    tag_label_sql,
    trimmed_sql,
)

# Saved searches, as (fiat hint, stablecoin hint).
PAIR_SEARCHES = (
    ("eur", None),
    (None, "usdc"),
    ("try", "Usdt"),
    ("usdc", ""),
    ("brl", None),
)

_RESOLVED_REQUESTS_CTE = f"""typed AS (
    SELECT request_id, start_ts, end_ts, {tag_label_sql("tag")} AS tag, {trimmed_sql("exchange")} AS exchange,
           {trimmed_sql("base")} AS base, {trimmed_sql("quote")} AS quote
    FROM pair_requests),
resolved AS (
    SELECT *, upper(base || '/' || quote) AS direct, upper(quote || '/' || base) AS reversed,
           CASE WHEN (exchange, direct) IN (SELECT (exchange, symbol) FROM exchange_markets) THEN direct
                WHEN (exchange, reversed) IN (SELECT (exchange, symbol) FROM exchange_markets) THEN reversed
           END AS symbol,
           coalesce(nullif(tag, ''),
                    concat_ws('_', exchange, base, quote, strftime(start_ts, '%Y-%m-%d_%H:%M'))) AS label
    FROM typed)"""

_OHLCV_AGGREGATES_SQL = """first(price ORDER BY timestamp, id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY timestamp, id) AS close, sum(amount) AS volume"""

_REQUEST_BARS_CTE = f"""{_RESOLVED_REQUESTS_CTE}, {CLEAN_TRADES_CTE}, {LATEST_CANDLES_CTE},
from_trades AS (
    SELECT request_id, 'trades' AS source, date_trunc('hour', traded_at) AS date, {_OHLCV_AGGREGATES_SQL}
    FROM resolved JOIN trades USING (exchange, symbol) WHERE traded_at >= start_ts AND traded_at < end_ts GROUP BY ALL),
bars AS (
    FROM from_trades UNION ALL
    SELECT request_id, 'candles', date, open, high, low, close, volume
    FROM resolved JOIN candles USING (exchange, symbol)
    WHERE date BETWEEN start_ts AND end_ts AND request_id NOT IN (SELECT request_id FROM from_trades)),
summary AS (
    SELECT request_id, source, count(*) AS trades,
           round_even(coalesce(sum(volume), 0) * 100, 0) / 100 AS usdt_volume,
           round_even(coalesce(sum(volume * close), 0) * 100, 0) / 100 AS fiat_volume,
           round_even(coalesce(sum(volume * close), 0) / nullif(sum(volume), 0) * 10000, 0) / 10000 AS vwap
    FROM bars GROUP BY request_id, source)"""


def fiat_stable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fiat/stablecoin markets across all exchanges."""
    return markets.list_fiat_stable_markets(
        Inputs(spark, data_dir)["exchange_markets"], Warehouse.fresh(spark)
    )


FIAT_STABLE_PAIRS_SQL = f"""
WITH {FIAT_STABLE_SYMBOLS_CTE}
SELECT DISTINCT exchange, symbol, fiat, stablecoin FROM exchange_markets JOIN spellings USING (symbol)"""


def pair_hint_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fiat/stablecoin markets matching each saved search."""
    return search_pairs(Inputs(spark, data_dir)["exchange_markets"], PAIR_SEARCHES)


PAIR_HINT_SEARCH_SQL = f"""
SELECT search_no, exchange, symbol
FROM ({FIAT_STABLE_PAIRS_SQL})
JOIN (VALUES (1, ['EUR']), (2, ['USDC']), (3, ['TRY', 'USDT']), (4, ['USDC']), (5, ['BRL'])) s(search_no, hints)
ON list_has_all([fiat, stablecoin], hints)"""


def exchange_pair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested or catalogued exchange trades EUR against USDC, with the reason if not."""
    inputs = Inputs(spark, data_dir)
    return get_search_outcomes(
        inputs["pair_requests"], inputs["exchange_markets"], ("eur", "usdc")
    )


EXCHANGE_PAIR_REPORT_SQL = f"""
WITH {FIAT_STABLE_SYMBOLS_CTE},
asked AS (SELECT {trimmed_sql("exchange")} AS exchange, count(*) AS asked FROM pair_requests GROUP BY 1),
listed AS (SELECT DISTINCT * FROM exchange_markets LEFT JOIN spellings USING (symbol))
SELECT exchange, coalesce(max(asked), 0) AS requests, count(symbol) AS markets, count(fiat) AS pairs,
       count(*) FILTER (fiat = 'EUR' AND stablecoin = 'USDC') AS matches,
       CASE WHEN markets = 0 THEN 'unknown_exchange' WHEN matches = 0 THEN 'no_pairs' ELSE 'found' END AS status
FROM asked FULL JOIN listed USING (exchange) GROUP BY exchange"""


def resolve_pair_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested pair to the direct or reversed symbol listed on its exchange, if any."""
    inputs = Inputs(spark, data_dir)
    return resolve_requests(inputs["pair_requests"], inputs["exchange_markets"]).drop(
        "label", "start_ts", "end_ts"
    )


RESOLVE_PAIR_REQUESTS_SQL = f"""
WITH {_RESOLVED_REQUESTS_CTE}
SELECT request_id, exchange, symbol, symbol AS adjusted_pair,
       CASE symbol WHEN direct THEN 'direct' WHEN reversed THEN 'reversed' ELSE 'unlisted' END AS resolution
FROM resolved"""


def market_request_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and VWAP for each requested market and period."""
    inputs = Inputs(spark, data_dir)
    staged = markets.stage_resolved_requests(
        inputs["pair_requests"], inputs["exchange_markets"]
    )
    return summarise_requests(
        staged.frame,
        inputs["market_trades"],
        inputs["market_candles"],
        staged.metrics["span"],
    )


MARKET_REQUEST_SUMMARY_SQL = f"""
WITH {_REQUEST_BARS_CTE}
SELECT request_id, exchange, symbol, source, usdt_volume, fiat_volume, vwap, trades, start_ts, end_ts
FROM summary JOIN resolved USING (request_id)"""


def market_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and load each request's hourly bars with their totals and return the market table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    requests = inputs["pair_requests"]
    listings = inputs["exchange_markets"]
    markets.load_market_history(
        requests, listings, inputs["market_trades"], inputs["market_candles"], warehouse
    )
    return markets.market_table(warehouse).read().drop("exchange_folder")


MARKET_HISTORY_LOAD_SQL = f"""
WITH {_REQUEST_BARS_CTE}
SELECT request_id, date, open, high, low, close, volume, vwap, exchange, symbol, symbol AS adjusted_pair, label,
       usdt_volume, fiat_volume
FROM bars JOIN summary USING (request_id) JOIN resolved USING (request_id)"""


def market_candle_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the candles for all requests to CSV, then read them back."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    requests = inputs["pair_requests"]
    listings = inputs["exchange_markets"]
    markets.export_market_candles(
        requests, listings, inputs["market_candles"], warehouse
    )
    return markets.read_market_export(warehouse)


MARKET_CANDLE_EXPORT_SQL = f"""
WITH {_RESOLVED_REQUESTS_CTE}, {LATEST_CANDLES_CTE}
SELECT request_id, label, date, open, high, low, close, volume
FROM resolved JOIN candles USING (exchange, symbol) WHERE date BETWEEN start_ts AND end_ts"""


def trade_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all trades into hourly OHLCV bars."""
    return build_trade_bars(Inputs(spark, data_dir)["market_trades"])


TRADE_HOURLY_BARS_SQL = f"""
WITH {CLEAN_TRADES_CTE}
SELECT exchange, symbol, date_trunc('hour', traded_at) AS date, {_OHLCV_AGGREGATES_SQL}, count(*) AS trade_count
FROM trades GROUP BY ALL"""


def candle_refetch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert provisional then final candles, replay the provisional batch and return the candle table."""
    candles = Inputs(spark, data_dir)["market_candles"]
    warehouse = Warehouse.fresh(spark)
    is_provisional = col("fetched_at") < timestamp_millis("timestamp") + lit(HOUR)
    for batch_filter in (is_provisional, ~is_provisional, is_provisional):
        upsert_candles(candles.filter(batch_filter), warehouse)
    table = candle_table(warehouse)
    return table.read().drop(*table.partition_by)


CANDLE_REFETCH_UPSERT_SQL = """
SELECT exchange, symbol, epoch_ms(timestamp) AS date, open, high, low, close, volume, fetched_at,
       fetched_at > min(fetched_at) OVER (PARTITION BY exchange, symbol, timestamp) AS replaced
FROM market_candles
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, timestamp ORDER BY fetched_at DESC) = 1"""


def candle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate candles and return the quarantined rows with their failure reasons."""
    warehouse = Warehouse.fresh(spark)
    markets.validate_candles(Inputs(spark, data_dir)["market_candles"], warehouse)
    return markets.invalid_candles_table(warehouse).read().drop(*OHLCV, "month")


CANDLE_VALIDATION_SQL = f"""
WITH {LATEST_CANDLES_CTE}
SELECT exchange, symbol, date, fetched_at,
       CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
            WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price'
            WHEN volume < 0 THEN 'negative_volume'
            WHEN high < low THEN 'high_below_low'
            WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'outside_range'
       END AS reason
FROM candles WHERE reason IS NOT NULL"""


def market_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-free hourly bars per market from valid candles, falling back to trades, then a forward-filled close."""
    inputs = Inputs(spark, data_dir)
    return markets.repair_market_history(
        inputs["market_candles"], inputs["market_trades"], Warehouse.fresh(spark)
    )


MARKET_HISTORY_REPAIR_SQL = f"""
WITH {LATEST_CANDLES_CTE}, {CLEAN_TRADES_CTE},
sound AS (
    SELECT exchange, symbol, date, open, high, low, close, volume, 'candle' AS source FROM candles
    WHERE low > 0 AND open BETWEEN low AND high AND close BETWEEN low AND high AND volume >= 0),
rebuilt AS (
    SELECT exchange, symbol, date_trunc('hour', traded_at) AS date, first(price ORDER BY traded_at, id), max(price),
           min(price), last(price ORDER BY traded_at, id), sum(amount), 'trades'
    FROM trades WHERE price > 0 AND amount > 0 GROUP BY 1, 2, 3),
bars AS (FROM sound UNION ALL FROM rebuilt ANTI JOIN sound USING (exchange, symbol, date)),
hours AS (
    SELECT exchange, symbol, unnest(generate_series(min(date), max(date), INTERVAL 1 HOUR)) AS hour
    FROM bars GROUP BY 1, 2)
SELECT b.exchange, b.symbol, hour AS date, if(hour = b.date, open, close) AS open,
       if(hour = b.date, high, close) AS high, if(hour = b.date, low, close) AS low, close,
       if(hour = b.date, volume, 0) AS volume, if(hour = b.date, source, 'carried') AS source
FROM hours h ASOF JOIN bars b ON b.exchange = h.exchange AND b.symbol = h.symbol AND hour >= b.date"""
