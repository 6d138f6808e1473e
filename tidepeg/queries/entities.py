"""Queries for stablecoin flows between labelled entities."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs
from tidepeg.analytics import entities
from tidepeg.queries.fragments import (
    COIN_PAYMENTS_CTE,
    DECIMAL_COIN_PAYMENTS_CTE,
    DECIMAL_USDT_PAYMENTS_CTE,
    LABELLED_PAYMENTS_CTE,
    USDT_PAYMENTS_CTE,
)

# Requires the ``paid`` and ``received`` CTEs to be defined first; ``received`` is a subset of ``named``.
INFLOW_CALENDAR_CTE = """inflows AS (
    SELECT to_entity AS entity, day, coalesce(sum(amount), 0) AS inflow
    FROM (SELECT to_entity, unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM paid))::DATE AS day
          FROM received WHERE to_entity IS NOT NULL GROUP BY to_entity)
    LEFT JOIN received USING (to_entity, day) GROUP BY 1, 2)"""


def entity_daily_netflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily stablecoin inflow, outflow and net flow per entity."""
    inputs = Inputs(spark, data_dir)
    return entities.compute_daily_netflow(
        inputs["token_transfers"], inputs["address_labels"]
    )


ENTITY_DAILY_NETFLOW_SQL = f"""
WITH {DECIMAL_COIN_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE},
sides AS (
    SELECT day, symbol, unnest([to_entity, from_entity]) AS entity,
           unnest([amount, 0]) AS came, unnest([0, amount]) AS went
    FROM named WHERE from_entity IS DISTINCT FROM to_entity)
SELECT day, symbol, entity, sum(came) AS inflow, sum(went) AS outflow, inflow - outflow AS net_flow,
       count(*) AS transfers
FROM sides WHERE entity IS NOT NULL GROUP BY 1, 2, 3"""


def entity_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly USDT volume by sending and receiving entity."""
    inputs = Inputs(spark, data_dir)
    return entities.build_flow_matrix(
        inputs["token_transfers"], inputs["address_labels"]
    )


ENTITY_FLOW_MATRIX_SQL = f"""
WITH {USDT_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE}
SELECT *, volume / sum(volume) OVER (PARTITION BY month, from_entity) AS share
FROM (SELECT date_trunc('month', day)::DATE AS month, coalesce(from_entity, 'unlabelled') AS from_entity,
             coalesce(to_entity, 'unlabelled') AS to_entity, count(*) AS transfers, sum(amount) AS volume,
             count(DISTINCT from_address) AS senders
      FROM named GROUP BY 1, 2, 3)"""


def largest_daily_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest transfers per day and stablecoin, with sender and receiver entities."""
    inputs = Inputs(spark, data_dir)
    return entities.find_largest_transfers(
        inputs["token_transfers"], inputs["address_labels"]
    )


LARGEST_DAILY_TRANSFERS_SQL = f"""
WITH {COIN_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE}
SELECT day, symbol,
       (row_number() OVER (PARTITION BY day, symbol ORDER BY amount DESC, tx_hash, event_index))::INT AS rank,
       tx_hash, event_index, from_address, from_entity, to_address, to_entity, amount
FROM named QUALIFY rank <= 10"""


def entity_top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's top ten external sender addresses by USDT volume."""
    inputs = Inputs(spark, data_dir)
    return entities.find_top_counterparties(
        inputs["token_transfers"], inputs["address_labels"]
    )


ENTITY_TOP_COUNTERPARTIES_SQL = f"""
WITH {DECIMAL_USDT_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE}
SELECT entity, (row_number() OVER (PARTITION BY entity ORDER BY volume DESC, address))::INT AS rank, address, volume,
       transfers, volume::DOUBLE / nullif(sum(volume) OVER (PARTITION BY entity), 0)::DOUBLE AS share
FROM (SELECT to_entity AS entity, from_address AS address, sum(amount) AS volume, count(*) AS transfers FROM named
      WHERE to_entity IS NOT NULL AND from_address IS NOT NULL AND from_entity IS DISTINCT FROM to_entity GROUP BY 1, 2)
QUALIFY rank <= 10"""


def entity_inflow_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily USDT inflow per entity and flag spikes by z-score against the previous 14 days."""
    inputs = Inputs(spark, data_dir)
    return entities.score_inflow_spikes(
        inputs["token_transfers"], inputs["address_labels"]
    )


ENTITY_INFLOW_SPIKES_SQL = f"""
WITH {USDT_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE},
received AS (FROM named WHERE from_entity IS DISTINCT FROM to_entity), {INFLOW_CALENDAR_CTE}
SELECT d.entity, d.day, d.inflow, avg(b.inflow) AS baseline,
       CASE WHEN min(b.inflow) < max(b.inflow) THEN (d.inflow - baseline) / stddev_samp(b.inflow) END AS z_score,
       coalesce(z_score > 3, false) AS spike
FROM inflows d JOIN inflows b ON b.entity = d.entity AND b.day BETWEEN d.day - 14 AND d.day - 1
GROUP BY 1, 2, 3 HAVING count(*) = 14"""


def depositor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention of each entity's USDT depositors."""
    inputs = Inputs(spark, data_dir)
    return entities.retention(inputs["token_transfers"], inputs["address_labels"])


DEPOSITOR_RETENTION_SQL = f"""
WITH {USDT_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE},
deposits AS (
    SELECT to_entity AS entity, from_address, date_trunc('week', day)::DATE AS week,
           min(week) OVER (PARTITION BY to_entity, from_address) AS cohort_week
    FROM named WHERE to_entity IS NOT NULL AND from_address IS NOT NULL AND from_entity IS NULL),
weekly AS (
    SELECT entity, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT from_address) AS active
    FROM deposits GROUP BY ALL)
SELECT w.*, c.active AS cohort_size, w.active / c.active AS retention
FROM weekly w JOIN weekly c ON c.entity = w.entity AND c.cohort_week = w.cohort_week AND c.weeks_later = 0"""
