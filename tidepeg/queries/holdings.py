"""Queries for stablecoin holder concentration, holding age and on-chain swaps."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs
from tidepeg.analytics.holdings import (
    compute_holder_concentration,
    compute_holding_ages,
)
from tidepeg.analytics.swaps import detect_pool_swaps
from tidepeg.functions.assets import STABLECOINS, ZERO_ADDRESS
from tidepeg.queries.fragments import DECIMAL_COIN_PAYMENTS_CTE, OPENING_HOLDINGS_CTE


def stablecoin_holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily holder count, exchange-held balance and top-ten holder share per stablecoin."""
    inputs = Inputs(spark, data_dir)
    return compute_holder_concentration(
        inputs["token_transfers"], inputs["opening_balances"], inputs["address_labels"]
    )


STABLECOIN_HOLDER_CONCENTRATION_SQL = f"""
WITH {DECIMAL_COIN_PAYMENTS_CTE}, {OPENING_HOLDINGS_CTE},
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM paid),
changes AS (
    SELECT symbol, unnest([from_address, to_address]) AS address, unnest([-amount, amount]) AS amount, day AS since
    FROM paid UNION ALL SELECT *, DATE '1900-01-01' FROM opening WHERE symbol IN {STABLECOINS}),
holdings AS (
    SELECT symbol, day, address, sum(amount) AS holding,
           row_number() OVER (PARTITION BY symbol, day ORDER BY holding DESC) AS place
    FROM changes JOIN days ON since <= day WHERE address <> '{ZERO_ADDRESS}' GROUP BY 1, 2, 3 HAVING holding > 0),
exchanges AS (SELECT lower(address) FROM address_labels WHERE label_type = 'cex')
SELECT symbol, day, count(*) AS holders, sum(holding) AS held,
       sum(if(address IN (FROM exchanges), holding, 0)) AS exchange_held,
       (sum(holding) FILTER (place <= 10))::DOUBLE / held AS top_ten_share
FROM holdings GROUP BY 1, 2"""


def transfer_holding_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long the sender held the USDT in each transfer, using FIFO accounting."""
    inputs = Inputs(spark, data_dir)
    return compute_holding_ages(inputs["token_transfers"], inputs["opening_balances"])


def onchain_stablecoin_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stablecoin swaps in DEX pools and compute their exchange rates."""
    inputs = Inputs(spark, data_dir)
    return detect_pool_swaps(inputs["token_transfers"], inputs["address_labels"])


ONCHAIN_STABLECOIN_SWAPS_SQL = f"""
WITH moves AS (
    SELECT DISTINCT * REPLACE (lower(from_address) AS from_address, lower(to_address) AS to_address)
    FROM token_transfers t WHERE symbol IS NOT NULL AND amount > 0 AND lower(t.from_address) <> lower(t.to_address)),
sold AS (
    SELECT tx_hash, to_address AS pool, arg_min(block_timestamp, event_index) AS swapped_at,
           arg_min(from_address, event_index) AS trader, min(symbol) AS sold_symbol, sum(amount) AS sold_amount
    FROM moves GROUP BY 1, 2 HAVING count(DISTINCT symbol) = 1),
bought AS (
    SELECT tx_hash, from_address AS pool, min(symbol) AS bought_symbol, sum(amount) AS bought_amount
    FROM moves GROUP BY 1, 2 HAVING count(DISTINCT symbol) = 1)
SELECT *, bought_amount / sold_amount AS rate FROM sold JOIN bought USING (tx_hash, pool)
WHERE pool IN (SELECT lower(address) FROM address_labels WHERE label_type = 'dex') AND sold_symbol <> bought_symbol
  AND (sold_symbol IN {STABLECOINS} OR bought_symbol IN {STABLECOINS})"""
