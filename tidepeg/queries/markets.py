"""Analytics queries over exchange trades and OHLCV candles."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs
from tidepeg.analytics import markets
from tidepeg.queries.fragments import (
    FIAT_STABLE_SYMBOLS_CTE,
    LATEST_CANDLES_CTE,
    CLEAN_TRADES_CTE,
    TRADED_CANDLES_CTE,
)


def fiat_stable_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volume and the volume-weighted rate per fiat/stablecoin pair across all exchanges."""
    return markets.compute_fiat_stable_volume(Inputs(spark, data_dir)["market_candles"])


FIAT_STABLE_DAILY_VOLUME_SQL = f"""
WITH {TRADED_CANDLES_CTE}, {FIAT_STABLE_SYMBOLS_CTE}
SELECT date::DATE AS day, fiat, stablecoin, sum(volume * if(coin_first, 1, close)) AS stable_volume,
       sum(volume * if(coin_first, close, 1)) AS fiat_volume, fiat_volume / stable_volume AS rate,
       count(DISTINCT exchange) AS exchanges
FROM traded JOIN spellings USING (symbol) GROUP BY 1, 2, 3"""


def exchange_share_and_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each exchange's daily market share and price premium per fiat/stablecoin pair."""
    return markets.compute_market_share_and_premium(
        Inputs(spark, data_dir)["market_candles"]
    )


EXCHANGE_SHARE_AND_PREMIUM_SQL = f"""
WITH {TRADED_CANDLES_CTE}, {FIAT_STABLE_SYMBOLS_CTE}
SELECT day, fiat, stablecoin, exchange, coins AS stable_volume, coins / sum(coins) OVER pair AS share,
       money / coins AS rate, 10000 * (rate / (sum(money) OVER pair / sum(coins) OVER pair) - 1) AS premium_bps
FROM (SELECT date::DATE AS day, fiat, stablecoin, exchange, sum(volume * if(coin_first, 1, close)) AS coins,
             sum(volume * if(coin_first, close, 1)) AS money
      FROM traded JOIN spellings USING (symbol) GROUP BY ALL)
WINDOW pair AS (PARTITION BY day, fiat, stablecoin)"""


def fiat_net_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stablecoin buy and sell volume per fiat/stablecoin pair."""
    return markets.compute_net_buying(Inputs(spark, data_dir)["market_trades"])


FIAT_NET_BUYING_SQL = f"""
WITH {CLEAN_TRADES_CTE}, {FIAT_STABLE_SYMBOLS_CTE},
sized AS (
    SELECT *, amount * if(coin_first, 1, price) AS size FROM trades JOIN spellings USING (symbol)
    WHERE price > 0 AND amount > 0)
SELECT traded_at::DATE AS day, fiat, stablecoin,
       sum(if(side = if(coin_first, 'buy', 'sell'), size, 0)) AS bought,
       sum(if(side = if(coin_first, 'sell', 'buy'), size, 0)) AS sold,
       sum(if(side IN ('buy', 'sell'), 0, size)) AS unknown_side, bought / nullif(bought + sold, 0) AS buy_share
FROM sized GROUP BY 1, 2, 3"""


def cross_exchange_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly gap between the lowest- and highest-priced exchanges for each symbol."""
    return markets.compute_price_gaps(Inputs(spark, data_dir)["market_candles"])


CROSS_EXCHANGE_PRICE_GAP_SQL = f"""
WITH {TRADED_CANDLES_CTE}
SELECT symbol, date, count(*) AS exchanges,
       first(exchange ORDER BY close, exchange) AS low_exchange, min(close) AS low_close,
       first(exchange ORDER BY close DESC, exchange) AS high_exchange, max(close) AS high_close,
       10000 * (high_close - low_close) / low_close AS gap_bps
FROM traded GROUP BY symbol, date HAVING count(*) > 1"""


def depeg_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a stablecoin deviated from its USD peg by more than 0.5%."""
    return markets.detect_depegs(Inputs(spark, data_dir)["market_candles"])


DEPEG_EPISODES_SQL = f"""
WITH {TRADED_CANDLES_CTE}, {FIAT_STABLE_SYMBOLS_CTE},
off_peg AS (
    SELECT *, lag(timestamp) OVER (PARTITION BY exchange, symbol ORDER BY date)
              IS DISTINCT FROM timestamp - 3600000 AS opens
    FROM traded JOIN spellings USING (symbol) WHERE coin_first AND fiat = 'USD' AND (close < 0.995 OR close > 1.005)),
episodes AS (SELECT *, count_if(opens) OVER (PARTITION BY exchange, symbol ORDER BY date) AS episode FROM off_peg)
SELECT exchange, symbol, min(date) AS first_hour, max(date) AS last_hour, count(*) AS hours,
       min(close) AS min_close, max(close) AS max_close, sum(volume) AS volume
FROM episodes GROUP BY exchange, symbol, episode"""


def rolling_day_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour volume and VWAP per market and hour."""
    return markets.compute_rolling_vwap(Inputs(spark, data_dir)["market_candles"])


ROLLING_DAY_VWAP_SQL = f"""
WITH {TRADED_CANDLES_CTE}
SELECT exchange, symbol, date, count(*) OVER w AS candles, sum(volume) OVER w AS volume_24h,
       sum(volume * close) OVER w / sum(volume) OVER w AS vwap_24h
FROM traded WINDOW w AS (PARTITION BY exchange, symbol ORDER BY timestamp RANGE 86399999 PRECEDING)"""


def candle_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each market's hourly candles so they can be backfilled."""
    return markets.find_candle_gaps(Inputs(spark, data_dir)["market_candles"])


CANDLE_GAP_REPORT_SQL = f"""
WITH {LATEST_CANDLES_CTE}
SELECT a.exchange, a.symbol, a.date + INTERVAL 1 HOUR AS gap_start, b.date AS gap_end,
       (b.timestamp - a.timestamp) // 3600000 - 1 AS missing_hours
FROM candles a ASOF JOIN candles b ON a.exchange = b.exchange AND a.symbol = b.symbol AND a.date < b.date
WHERE missing_hours > 0"""


def trade_candle_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ingested trades against hourly exchange candles to detect skipped pages and out-of-range prices."""
    inputs = Inputs(spark, data_dir)
    return markets.reconcile_trades(inputs["market_trades"], inputs["market_candles"])


TRADE_CANDLE_RECONCILIATION_SQL = f"""
WITH {CLEAN_TRADES_CTE}, {LATEST_CANDLES_CTE}
SELECT exchange, symbol, date, count(*) AS trade_count, sum(amount) AS trade_volume,
       fetched_at IS NOT NULL AS has_candle, volume AS candle_volume,
       CASE WHEN volume > 0 THEN sum(amount) / volume END AS coverage,
       count(*) FILTER (price < low OR price > high) AS outside_range
FROM (SELECT *, date_trunc('hour', traded_at) AS date FROM trades) LEFT JOIN candles USING (exchange, symbol, date)
GROUP BY exchange, symbol, date, fetched_at, volume"""
