"""Queries that extract and load USDT transfers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs, Warehouse
from tidepeg.functions.times import HOUR
from tidepeg.operators.flow_requests import DEFAULT_FLOW_TABLE
from tidepeg.operators.labels import label_transfers
from tidepeg.operators.ordering import sort_with_salt
from tidepeg.operators.transfers import (
    compute_chunk_totals,
    number_by_time,
    filter_by_token,
)
from tidepeg.plans import flows
from tidepeg.plans.flows import EXPORT_COLUMNS, FlowRequest
from tidepeg.plans.revisions import arrival_days_table, load_arrivals
from tidepeg.queries.fragments import FLOW_REQUESTS_CTE, trimmed_sql

QUARTER_START = datetime(2024, 1, 2, 0, 30)
QUARTER_END = datetime(2024, 3, 30, 12, 30)

_IN_QUARTER = f"BETWEEN '{QUARTER_START}' AND '{QUARTER_END}'"


def labelled_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all USDT transfers with sender and receiver entity labels, sorted by timestamp."""
    inputs = Inputs(spark, data_dir)
    labelled = label_transfers(
        filter_by_token(inputs["token_transfers"]), inputs["address_labels"]
    )
    return sort_with_salt(labelled.select(*EXPORT_COLUMNS), ["date"])


LABELLED_FLOWS_SQL = """
SELECT block_timestamp AS date, tx_hash, from_address, sender.label AS from_entity, to_address,
       receiver.label AS to_entity, amount AS usdt_amount
FROM token_transfers
LEFT JOIN address_labels sender ON lower(sender.address) = lower(from_address)
LEFT JOIN address_labels receiver ON lower(receiver.address) = lower(to_address)
WHERE symbol = 'USDT'"""


def flow_period_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and load first-quarter flows in a single batch and return the flow table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    request = FlowRequest(QUARTER_START, QUARTER_END, " q1 review ")
    flows.load_flow_period(
        inputs["token_transfers"], inputs["address_labels"], warehouse, request
    )
    return flows.read_flows(warehouse)


FLOW_PERIOD_LOAD_SQL = f"""
SELECT date, strftime(date, '%Y-%m-%d %H:%M:%S') AS date_utc, * EXCLUDE (date), 'q1_review' AS label
FROM ({LABELLED_FLOWS_SQL}) WHERE date {_IN_QUARTER}"""


def flow_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and load first-quarter flows in 24-hour chunks and return the flow table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    request = FlowRequest(QUARTER_START, QUARTER_END, "q1_daily")
    flows.load_flow_days(
        inputs["token_transfers"], inputs["address_labels"], warehouse, request
    )
    return flows.read_flows(warehouse, with_chunks=True)


FLOW_DAILY_LOAD_SQL = f"""
SELECT start::DATE AS chunk_date, f.* REPLACE ('q1_daily' AS label)
FROM ({FLOW_PERIOD_LOAD_SQL}) f
ASOF JOIN range(TIMESTAMP '{QUARTER_START}', TIMESTAMP '{QUARTER_END}', INTERVAL 1 DAY) c(start) ON start <= date"""


def flow_chunk_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export first-quarter flows as daily CSV chunks without uploading, then read them back."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    request = FlowRequest(QUARTER_START, QUARTER_END, "q1_daily", upload=False)
    flows.load_flow_days(
        inputs["token_transfers"], inputs["address_labels"], warehouse, request
    )
    return flows.read_flow_export(warehouse).select("chunk_date", *EXPORT_COLUMNS)


FLOW_CHUNK_EXPORT_SQL = (
    f"SELECT * EXCLUDE (date_utc, label) FROM ({FLOW_DAILY_LOAD_SQL})"
)


def flow_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all user-entered flow requests as one job and return export and upload counts per request."""
    inputs = Inputs(spark, data_dir)
    return flows.run_flow_requests(
        inputs["flow_requests"],
        inputs["token_transfers"],
        inputs["address_labels"],
        Warehouse.fresh(spark),
    )


FLOW_REQUEST_BATCH_SQL = f"""
WITH {FLOW_REQUESTS_CTE},
parsed AS (
    SELECT request_id, start_ts, end_ts, start_ts IS NOT NULL AND end_ts IS NOT NULL AS valid,
           coalesce(label, '') AS label,
           coalesce(nullif({trimmed_sql("table_id")}, ''), '{DEFAULT_FLOW_TABLE}') AS target_table,
           coalesce(lower({trimmed_sql("daily")}) = 'y', false) AS daily,
           coalesce(lower({trimmed_sql("upload")}) = 'y', false) AS upload
    FROM requests),
served AS (
    SELECT request_id, count(*) AS found,
           count(DISTINCT least(floor(epoch(date - start_ts) / 86400),
                                ceil(epoch(end_ts - start_ts) / 86400) - 1)) AS chunks
    FROM parsed JOIN ({LABELLED_FLOWS_SQL}) ON date BETWEEN start_ts AND end_ts
    WHERE NOT daily OR start_ts < end_ts GROUP BY ALL)
SELECT request_id, valid, label, target_table, coalesce(found, 0) AS row_count,
       CASE WHEN valid AND NOT daily THEN 1 ELSE coalesce(chunks, 0) END AS exports,
       CASE WHEN upload THEN row_count ELSE 0 END AS uploaded_rows
FROM parsed LEFT JOIN served USING (request_id)"""


def flow_hourly_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-quarter row counts and USDT totals per one-hour chunk, aligned to the period start."""
    return compute_chunk_totals(
        filter_by_token(Inputs(spark, data_dir)["token_transfers"]),
        QUARTER_START,
        QUARTER_END,
        HOUR,
    )


FLOW_HOURLY_CHUNKS_SQL = f"""
SELECT date_sub('hour', TIMESTAMP '{QUARTER_START}', start) AS chunk_no, start AS chunk_start,
       least(start + INTERVAL 1 HOUR, TIMESTAMP '{QUARTER_END}') AS chunk_end,
       count(*) AS row_count, coalesce(sum(amount), 0) AS usdt_amount
FROM token_transfers
ASOF JOIN range(TIMESTAMP '{QUARTER_START}', TIMESTAMP '{QUARTER_END}', INTERVAL 1 HOUR) c(start)
ON start <= block_timestamp
WHERE symbol = 'USDT' AND block_timestamp {_IN_QUARTER} GROUP BY start"""


def transfers_in_time_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all USDT transfers in chronological order."""
    return number_by_time(filter_by_token(Inputs(spark, data_dir)["token_transfers"]))


def flow_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals for three incremental loads by arrival time, flagging days updated by late-arriving rows."""
    transfers = Inputs(spark, data_dir)["token_transfers"]
    warehouse = Warehouse.fresh(spark)
    for cutoff in (datetime(2024, 2, 1), datetime(2024, 3, 1), None):
        load_arrivals(transfers, warehouse, cutoff)
    return arrival_days_table(warehouse).read()


FLOW_LATE_BACKFILL_SQL = """
WITH added AS (
    SELECT CASE WHEN inserted_at < '2024-02-01' THEN 1 WHEN inserted_at < '2024-03-01' THEN 2 ELSE 3 END AS run_no,
           block_timestamp::DATE AS day, count(*) AS added_rows, coalesce(sum(amount), 0) AS amount
    FROM (SELECT DISTINCT * FROM token_transfers WHERE symbol = 'USDT') GROUP BY 1, 2)
SELECT run_no, day, added_rows, (sum(added_rows) OVER runs)::BIGINT AS stored_rows,
       sum(amount) OVER runs AS stored_amount, row_number() OVER runs > 1 AS reopened
FROM added WINDOW runs AS (PARTITION BY day ORDER BY run_no)"""
