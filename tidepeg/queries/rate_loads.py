"""Queries that load rate observations into warehouse tables."""

from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidepeg import Inputs, Warehouse
from tidepeg.functions.times import timestamp_literal
from tidepeg.operators.series import CORE_SERIES, FIRST_DAY, get_rate_values
from tidepeg.plans.revisions import RATE_PARTITIONS, revised_rates_table, upsert_rates
from tidepeg.plans.yields import load_yields, yields_table
from tidepeg.queries.fragments import DATED_OBSERVATIONS_CTE, RATE_VALUES_CTE
from tidepeg.scratch import Staged
from tidepeg.sinks.audit import get_audit_table
from tidepeg.sinks.table import WriteRefused

AS_OF = date(2025, 4, 8)


def _yield_loads_sql(*run_dates: date) -> str:
    """Build the ``start_N``, ``load_N`` and ``stored_N`` CTEs for successive loads, numbered from 1."""
    ctes = [DATED_OBSERVATIONS_CTE, "stored_0 AS (SELECT date FROM dated LIMIT 0)"]
    for n, run_date in enumerate(run_dates, start=1):
        ctes.append(f"""
start_{n} AS (SELECT coalesce(max(date) + 1, DATE '{FIRST_DAY}') AS start, DATE '{run_date}' AS today FROM stored_{n - 1}),
filled_{n} AS (
    SELECT series_id, date, last_value(max(value) IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY date) AS value
    FROM dated, start_{n} WHERE series_id IN {CORE_SERIES} AND date BETWEEN start AND today
    GROUP BY series_id, date QUALIFY sum(count(raw)) OVER (PARTITION BY series_id) > 0),
load_{n} AS (
    SELECT *, dgs10 - dgs2 AS dgs10_dgs2_spread, dgs10 - fedfunds AS dgs10_fedfunds_spread
    FROM (SELECT date, value AS dgs10 FROM filled_{n} WHERE series_id = 'DGS10')
    FULL JOIN (SELECT date, value AS dgs2 FROM filled_{n} WHERE series_id = 'DGS2') USING (date)
    FULL JOIN (SELECT date, value AS fedfunds FROM filled_{n} WHERE series_id = 'FEDFUNDS') USING (date)),
stored_{n} AS (FROM stored_{n - 1} UNION ALL BY NAME FROM load_{n})""")
    return ",".join(ctes)


def _run_yield_loads(spark: SparkSession, data_dir: str, *run_dates: date) -> DataFrame:
    observations = Inputs(spark, data_dir)["rate_observations"]
    warehouse = Warehouse.fresh(spark)
    for run_date in run_dates:
        load_yields(observations, warehouse, run_date)
    return yields_table(warehouse).read().drop("load_start")


def yield_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load and return the daily rates table, with one column per core series and spread."""
    return _run_yield_loads(spark, data_dir, AS_OF)


YIELD_FULL_LOAD_SQL = f"WITH {_yield_loads_sql(AS_OF)} SELECT * FROM stored_1"

_LOAD_DAYS = (date(2024, 1, 12), date(2024, 2, 16), date(2024, 2, 16), AS_OF)


def yield_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four incremental loads, each appending only new dates, and return the daily rates table."""
    return _run_yield_loads(spark, data_dir, *_LOAD_DAYS)


YIELD_INCREMENTAL_LOAD_SQL = (
    f"WITH {_yield_loads_sql(*_LOAD_DAYS)} SELECT * FROM stored_4"
)

_DAYS_BEFORE_OUTAGE = (date(2024, 1, 12), date(2024, 1, 12), date(2024, 1, 14))


def yield_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of five rate loads. The fourth fails on a read-only table; the fifth catches up."""
    observations = Inputs(spark, data_dir)["rate_observations"]
    warehouse = Warehouse.fresh(spark)
    for run_date in _DAYS_BEFORE_OUTAGE:
        load_yields(observations, warehouse, run_date)
    with suppress(WriteRefused):
        load_yields(
            observations,
            warehouse,
            AS_OF,
            target=replace(yields_table(warehouse), read_only=True),
        )
    load_yields(observations, warehouse, AS_OF)
    return get_audit_table(warehouse).read()


def rate_revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert observations in three batches by fetch time and return the latest value per series and date."""
    observations = Inputs(spark, data_dir)["rate_observations"]
    warehouse = Warehouse.fresh(spark)
    fetched_at = col("fetched_at")
    feb_start = timestamp_literal(datetime(2024, 2, 1))
    mar_start = timestamp_literal(datetime(2024, 3, 1))
    for batch_filter in (
        fetched_at < feb_start,
        (fetched_at >= feb_start) & (fetched_at < mar_start),
        fetched_at >= mar_start,
    ):
        upsert_rates(observations.filter(batch_filter), warehouse)
    return revised_rates_table(warehouse).read().drop(*RATE_PARTITIONS)


RATE_REVISION_UPSERT_SQL = f"""
WITH {DATED_OBSERVATIONS_CTE}
SELECT series_id, date, first(value ORDER BY fetched_at DESC, value DESC NULLS LAST) AS value,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM dated GROUP BY ALL"""


def rate_table_write_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a rates table after a create, an overwrite, an append and a rejected second create."""
    table = Warehouse.fresh(spark).table(
        "rates", "write_no int, series_id string, date date, value double"
    )
    date_col = col("date")
    with Staged(
        get_rate_values(Inputs(spark, data_dir)["rate_observations"])
    ) as staged_rates:
        batches = [
            staged_rates.frame.withColumn("write_no", lit(write_no))
            for write_no in (1, 2, 3, 4)
        ]
        table.write(batches[0].filter(date_col < date(2024, 1, 1)), "fail")
        table.write(batches[1].filter(date_col < date(2024, 3, 1)), "replace")
        table.write(batches[2].filter(date_col >= date(2024, 2, 1)))
        with suppress(WriteRefused):
            table.write(batches[3], "fail")
    return table.read()


RATE_TABLE_WRITE_MODES_SQL = f"""
WITH {RATE_VALUES_CTE}
SELECT 2 AS write_no, * FROM rates WHERE date < '2024-03-01'
UNION ALL SELECT 3, * FROM rates WHERE date >= '2024-02-01'"""
