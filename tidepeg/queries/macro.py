"""Queries that combine on-chain flows, exchange prices and interest rates."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs
from tidepeg.analytics import macro
from tidepeg.models.regimes import detect_regimes
from tidepeg.operators.series import get_rate_values
from tidepeg.queries.entities import INFLOW_CALENDAR_CTE
from tidepeg.queries.fragments import (
    COIN_PAYMENTS_CTE,
    LATEST_CANDLES_CTE,
    LABELLED_PAYMENTS_CTE,
    RATE_VALUES_CTE,
    REGISTERED_ADDRESSES_CTE,
    TRADED_CANDLES_CTE,
    USDT_PAYMENTS_CTE,
)
from tidepeg.queries.markets import DEPEG_EPISODES_SQL


def daily_rates_flows_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily panel of on-chain USDT volume, exchange inflow, trading volume and interest rates."""
    inputs = Inputs(spark, data_dir)
    rates = get_rate_values(inputs["rate_observations"])
    return macro.build_daily_panel(
        inputs["token_transfers"],
        inputs["wallet_registry"],
        inputs["market_candles"],
        rates,
    )


DAILY_RATES_FLOWS_PANEL_SQL = f"""
WITH {USDT_PAYMENTS_CTE}, {REGISTERED_ADDRESSES_CTE}, {LATEST_CANDLES_CTE}, {RATE_VALUES_CTE},
on_chain AS (
    SELECT day, sum(amount) AS chain_volume,
           sum(if(r.address IS NOT NULL AND s.address IS NULL, amount, 0)) AS registry_inflow
    FROM paid LEFT JOIN registered s ON s.address = from_address LEFT JOIN registered r ON r.address = to_address
    GROUP BY day),
panel AS (
    SELECT *,
           (SELECT sum(volume) FROM candles
            WHERE date::DATE = day AND symbol LIKE 'USDT/%' AND volume > 0) AS traded_volume,
           (SELECT arg_max(value, date) FROM rates WHERE series_id = 'DGS10' AND date <= day) AS dgs10,
           (SELECT arg_max(value, date) FROM rates WHERE series_id = 'DGS2' AND date <= day) AS dgs2,
           (SELECT arg_max(value, date) FROM rates WHERE series_id = 'FEDFUNDS' AND date <= day) AS fedfunds
    FROM on_chain)
SELECT *, dgs10 - dgs2 AS curve_spread FROM panel"""


def flow_rate_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each entity's USDT inflow with ten-year yield changes lagged by zero to five days."""
    inputs = Inputs(spark, data_dir)
    rates = get_rate_values(inputs["rate_observations"])
    return macro.compute_lag_correlation(
        inputs["token_transfers"], inputs["address_labels"], rates
    )


FLOW_RATE_LAG_CORRELATION_SQL = f"""
WITH {USDT_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE}, received AS (FROM named), {INFLOW_CALENDAR_CTE}, {RATE_VALUES_CTE},
moves AS (SELECT date, round(value - lag(value) OVER (ORDER BY date), 6) AS x FROM rates WHERE series_id = 'DGS10')
SELECT entity, lag_days, count(x) AS pairs,
       CASE WHEN count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT inflow) FILTER (x IS NOT NULL) > 1
            THEN corr(x, inflow) END AS correlation
FROM (SELECT *, unnest(range(6))::INT AS lag_days FROM inflows) LEFT JOIN moves ON date = day - lag_days
GROUP BY entity, lag_days"""


def transfer_fiat_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each USDT transfer in USD at the latest exchange price available as of the transfer time."""
    inputs = Inputs(spark, data_dir)
    return macro.value_transfers_in_usd(
        inputs["token_transfers"], inputs["market_candles"]
    )


TRANSFER_FIAT_VALUE_SQL = f"""
WITH {TRADED_CANDLES_CTE},
prices AS (
    SELECT date AS price_hour, sum(close * volume) / sum(volume) AS price
    FROM traded WHERE symbol = 'USDT/USD' GROUP BY 1)
SELECT tx_hash, event_index, amount, price_hour, price, amount * price AS usd_value
FROM (SELECT DISTINCT * FROM token_transfers WHERE symbol = 'USDT')
ASOF LEFT JOIN prices ON price_hour <= block_timestamp - INTERVAL 1 HOUR"""


def depeg_exchange_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exchange inflow and outflow during each stablecoin depeg episode."""
    inputs = Inputs(spark, data_dir)
    return macro.aggregate_flows_by_depeg(
        inputs["token_transfers"], inputs["address_labels"], inputs["market_candles"]
    )


DEPEG_EXCHANGE_FLOWS_SQL = f"""
WITH {COIN_PAYMENTS_CTE},
owned AS (SELECT DISTINCT lower(address) AS address FROM address_labels WHERE label_type = 'cex'),
crossing AS (
    SELECT symbol || '/USD' AS market, date_trunc('hour', block_timestamp) AS hour, amount, s.address IS NULL AS inward
    FROM paid LEFT JOIN owned s ON s.address = from_address LEFT JOIN owned r ON r.address = to_address
    WHERE (s.address IS NULL) <> (r.address IS NULL))
SELECT exchange, symbol, first_hour, hours, min_close, max_close,
       sum(if(inward, amount, 0)) AS inflow, sum(if(NOT inward, amount, 0)) AS outflow
FROM ({DEPEG_EPISODES_SQL}) LEFT JOIN crossing ON market = symbol AND hour BETWEEN first_hour AND last_hour
GROUP BY ALL"""


def regime_exchange_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily net USDT exchange inflow by rate series and regime (easing, steady or tightening)."""
    inputs = Inputs(spark, data_dir)
    regimes = detect_regimes(get_rate_values(inputs["rate_observations"]))
    return macro.aggregate_flows_by_regime(
        inputs["token_transfers"], inputs["address_labels"], regimes
    )
