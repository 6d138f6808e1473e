"""Balance, supply and activity queries computed directly from the transfer log."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs
from tidepeg.analytics import addresses
from tidepeg.functions.assets import ZERO_ADDRESS
from tidepeg.queries.fragments import (
    DECIMAL_COIN_PAYMENTS_CTE,
    DECIMAL_USDT_PAYMENTS_CTE,
    FLOW_REQUESTS_CTE,
    USDT_PAYMENTS_CTE,
)


def address_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily running USDT balance of each address."""
    return addresses.compute_daily_balances(Inputs(spark, data_dir)["token_transfers"])


ADDRESS_DAILY_BALANCE_SQL = f"""
WITH {DECIMAL_USDT_PAYMENTS_CTE},
sides AS (
    SELECT day, unnest([to_address, from_address]) AS address, unnest([amount, 0]) AS came, unnest([0, amount]) AS went
    FROM paid)
SELECT address, day, sum(came) AS received, sum(went) AS sent,
       sum(sum(came - went)) OVER (PARTITION BY address ORDER BY day) AS balance
FROM sides WHERE address IS NOT NULL GROUP BY address, day"""


def stablecoin_supply_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily minted and burned amounts of each stablecoin."""
    return addresses.compute_supply_change(Inputs(spark, data_dir)["token_transfers"])


STABLECOIN_SUPPLY_CHANGE_SQL = f"""
WITH {DECIMAL_COIN_PAYMENTS_CTE}
SELECT *, sum(minted - burned) OVER (PARTITION BY symbol ORDER BY day) AS cumulative_change
FROM (SELECT symbol, day, sum(if(from_address = '{ZERO_ADDRESS}', amount, 0)) AS minted,
             sum(if(to_address = '{ZERO_ADDRESS}', amount, 0)) AS burned
      FROM paid WHERE '{ZERO_ADDRESS}' IN (from_address, to_address) GROUP BY symbol, day)"""


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the USDT transfers followed by a transfer in the opposite direction within 24 hours."""
    return addresses.find_round_trips(Inputs(spark, data_dir)["token_transfers"])


ROUND_TRIP_TRANSFERS_SQL = f"""
WITH {USDT_PAYMENTS_CTE}
SELECT a.tx_hash, a.event_index, a.from_address, a.to_address, a.amount, b.tx_hash AS return_tx_hash,
       b.amount AS return_amount, date_sub('second', a.block_timestamp, b.block_timestamp) AS delay_seconds
FROM paid a JOIN paid b ON b.from_address = a.to_address AND b.to_address = a.from_address
WHERE a.from_address <> a.to_address AND delay_seconds BETWEEN 1 AND 86400
QUALIFY row_number() OVER (PARTITION BY a.tx_hash, a.event_index
                           ORDER BY delay_seconds, b.tx_hash, b.event_index) = 1"""


def tagged_period_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare USDT activity in each tagged period with the immediately preceding period of equal length."""
    inputs = Inputs(spark, data_dir)
    return addresses.compare_periods(inputs["flow_requests"], inputs["token_transfers"])


TAGGED_PERIOD_COMPARISON_SQL = f"""
WITH {USDT_PAYMENTS_CTE}, {FLOW_REQUESTS_CTE},
matched AS (
    SELECT *, block_timestamp >= start_ts AS inside
    FROM requests LEFT JOIN paid ON block_timestamp BETWEEN start_ts - (end_ts - start_ts) AND end_ts
    WHERE start_ts < end_ts)
SELECT request_id, label, count(*) FILTER (inside) AS transfers, sum(if(inside, amount, 0)) AS volume,
       count(DISTINCT from_address) FILTER (inside) AS senders, count(*) FILTER (NOT inside) AS prior_transfers,
       sum(if(NOT inside, amount, 0)) AS prior_volume,
       count(DISTINCT from_address) FILTER (NOT inside) AS prior_senders,
       volume / nullif(prior_volume, 0) AS volume_ratio
FROM matched GROUP BY request_id, label"""
