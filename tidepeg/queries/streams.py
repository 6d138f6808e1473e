"""Streaming jobs, backfilled from the input tables in three batches with a restart between batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tidepeg import Inputs, Warehouse
from tidepeg.plans.wallets import seed_registry
from tidepeg.queries.fragments import (
    DATED_OBSERVATIONS_CTE,
    LABELLED_PAYMENTS_CTE,
    CLEAN_TRADES_CTE,
    REGISTERED_ADDRESSES_CTE,
    USDT_PAYMENTS_CTE,
)
from tidepeg.queries.wallets import ACTIVE_EXCHANGE_WALLETS_SQL, RECEIPTS_CTE
from tidepeg.streaming import rates, trades, transfers, wallets
from tidepeg.streaming.feeds import replay


def _replay_transfers(
    inputs: Inputs, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    replay(inputs["token_transfers"], unix_micros("inserted_at"), start_query)


def stream_labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream USDT transfers, label each exactly once and return the live flows table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    _replay_transfers(
        inputs,
        lambda stream: transfers.label_transfer_stream(
            stream, inputs["address_labels"], warehouse
        ),
    )
    return transfers.get_live_flows_table(warehouse).read().drop("batch_id")


STREAM_LABELLED_FLOWS_SQL = """
SELECT block_timestamp AS date, tx_hash, event_index, from_address, sender.label AS from_entity, to_address,
       receiver.label AS to_entity, amount AS usdt_amount
FROM (SELECT DISTINCT * FROM token_transfers WHERE symbol = 'USDT')
LEFT JOIN address_labels sender ON lower(sender.address) = lower(from_address)
LEFT JOIN address_labels receiver ON lower(receiver.address) = lower(to_address)"""


def stream_hourly_entity_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly USDT inflow per entity from the transfer stream."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    _replay_transfers(
        inputs,
        lambda stream: transfers.track_hourly_inflow(
            stream, inputs["address_labels"], warehouse
        ),
    )
    return transfers.get_hourly_inflow_table(warehouse).read().drop("batch_id", "day")


STREAM_HOURLY_ENTITY_INFLOW_SQL = f"""
WITH {USDT_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE}
SELECT to_entity AS entity, date_trunc('hour', block_timestamp) AS hour_start, count(*) AS transfers,
       sum(amount) AS inflow, max(amount) AS largest
FROM named WHERE to_entity IS NOT NULL GROUP BY 1, 2"""


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the USDT transfer stream by sender address."""
    warehouse = Warehouse.fresh(spark)
    _replay_transfers(
        Inputs(spark, data_dir),
        lambda stream: transfers.track_sessions(stream, warehouse),
    )
    return transfers.get_sessions_table(warehouse).read().drop("end_day")


STREAM_SENDER_SESSIONS_SQL = f"""
WITH {USDT_PAYMENTS_CTE},
pauses AS (
    SELECT *, block_timestamp - lag(block_timestamp) OVER (PARTITION BY from_address ORDER BY block_timestamp) AS pause
    FROM paid WHERE from_address IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY from_address ORDER BY block_timestamp) AS burst
    FROM pauses)
SELECT from_address AS address, min(block_timestamp) AS first_at, max(block_timestamp) AS last_at,
       count(*) AS transfers, sum(amount) AS volume
FROM numbered GROUP BY from_address, burst"""


def stream_pass_through_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for addresses that received USDT and sent the same amount within one hour."""
    warehouse = Warehouse.fresh(spark)
    _replay_transfers(
        Inputs(spark, data_dir),
        lambda stream: transfers.alert_pass_through(stream, warehouse),
    )
    return transfers.get_pass_through_table(warehouse).read().drop("batch_id")


STREAM_PASS_THROUGH_MATCH_SQL = f"""
WITH {USDT_PAYMENTS_CTE}
SELECT a.to_address AS address, a.tx_hash AS in_tx_hash, a.event_index AS in_event_index, b.tx_hash AS out_tx_hash,
       b.event_index AS out_event_index, a.amount,
       date_sub('second', a.block_timestamp, b.block_timestamp) AS delay_seconds
FROM paid a JOIN paid b ON b.from_address = a.to_address AND b.amount = a.amount
WHERE delay_seconds BETWEEN 1 AND 3600"""


def stream_sliding_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP per market from the trade stream, over one-hour windows that slide every 15 minutes."""
    market_trades = Inputs(spark, data_dir)["market_trades"]
    warehouse = Warehouse.fresh(spark)
    replay(
        market_trades,
        col("timestamp"),
        lambda stream: trades.track_sliding_vwap(stream, warehouse),
    )
    return trades.get_sliding_vwap_table(warehouse).read().drop("day")


STREAM_SLIDING_VWAP_SQL = f"""
WITH {CLEAN_TRADES_CTE}
SELECT exchange, symbol, time_bucket(INTERVAL 15 MINUTE, traded_at) - to_minutes(back) AS window_start,
       count(*) AS trade_count, sum(amount) AS volume, sum(price * amount) / sum(amount) AS vwap
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM trades WHERE price > 0 AND amount > 0) GROUP BY 1, 2, 3"""


def stream_wallet_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register active wallets discovered in the transaction stream and return the newly added wallets."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    registry = seed_registry(inputs["wallet_registry"], warehouse)
    replay(
        inputs["chain_transactions"],
        unix_micros("block_timestamp"),
        lambda stream: wallets.discover_wallets(
            stream, inputs["address_labels"], warehouse, registry
        ),
    )
    return wallets.read_discovered_wallets(warehouse)


STREAM_WALLET_DISCOVERY_SQL = f"""
WITH {RECEIPTS_CTE}, {REGISTERED_ADDRESSES_CTE}
SELECT * FROM ({ACTIVE_EXCHANGE_WALLETS_SQL}) JOIN receipts USING (address) ANTI JOIN registered USING (address)"""


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest value and change per series from a stream of observations and revisions."""
    observations = Inputs(spark, data_dir)["rate_observations"]
    warehouse = Warehouse.fresh(spark)
    replay(
        observations,
        unix_micros("fetched_at"),
        lambda stream: rates.track_latest_rates(stream, warehouse),
    )
    return rates.latest_rates(warehouse)


STREAM_LATEST_RATES_SQL = f"""
WITH {DATED_OBSERVATIONS_CTE}
SELECT *, lag(date) OVER w AS previous_date, lag(value) OVER w AS previous_value, value - previous_value AS change
FROM (SELECT series_id, date, arg_max(value, (fetched_at, value)) AS value
      FROM dated WHERE value IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY series_id ORDER BY date) QUALIFY lead(date) OVER w IS NULL"""
