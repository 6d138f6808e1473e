"""Maintenance of the rate history table through upserts from landed responses."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from tidepeg.operators.joins import lookup_join
from tidepeg.operators.series import FIRST_DAY, parse_observations
from tidepeg.plans.landing import ARRIVAL_ORDER, stage_and_validate
from tidepeg.plans.revisions import RATE_PARTITIONS, with_rate_partitions
from tidepeg.scratch import Staged, materialize
from tidepeg.sinks.audit import audit_load
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.sources import landed

RATE_HISTORY = "rate_history"

_RATE_KEY = ["series_id", "date"]


def rate_history_table(warehouse: Warehouse, name: str = RATE_HISTORY) -> Table:
    """Return the rate history table, which holds one value per series and date."""
    schema = "series_id string, date date, value double, year int, month int, shard int"
    return warehouse.table(name, schema, RATE_PARTITIONS)


def seed_rate_history(
    observations: DataFrame, warehouse: Warehouse, table: str = RATE_HISTORY
) -> None:
    """Seed the history, if it does not exist, with the latest fetched non-null value per series and date."""
    target = rate_history_table(warehouse, table)
    if not target.exists():
        target.write(
            _get_latest_values(parse_observations(observations), "fetched_at"),
            "replace_partitions",
        )


def refresh_rates(
    files: DataFrame,
    warehouse: Warehouse,
    series: DataFrame,
    start: date = FIRST_DAY,
    end: date = date.max,
    table: str = RATE_HISTORY,
) -> DataFrame:
    """Upsert the latest landed non-null value for each requested ``series_id`` and date in range into the history.

    Returns the full history, with each row's ``old_value`` and the ``action`` that this run took on it: ``kept``,
    ``inserted``, ``confirmed`` or ``revised``. Invalid files are quarantined, requested series without a valid record
    are reported, and the run is audited. Only partitions with a changed value are rewritten.
    """
    target = rate_history_table(warehouse, table)
    requested_series = series.select("series_id").distinct()
    parsed = landed.parse_observations(files)
    with audit_load(warehouse, target.name) as entry:
        entry.start_date, entry.end_date = start, end
        with stage_and_validate(
            parsed, warehouse, "observations", landed.extract_observation_records
        ) as records:
            selected = lookup_join(
                records.filter(col("date").between(start, end)),
                requested_series,
                ["series_id"],
                "left_semi",
            )
            incoming = materialize(_get_latest_values(selected, *ARRIVAL_ORDER))
        incoming_series = incoming.select("series_id").distinct()
        warehouse.report(
            f"series_without_records/{table}",
            requested_series.join(incoming_series, "series_id", "left_anti"),
        )

        target.recover()
        existing = target.partitions_of(incoming).select(
            *_RATE_KEY, col("value").alias("old_value")
        )
        is_changed = ~col("value").eqNullSafe(col("old_value"))
        compared = Staged(
            incoming.join(existing, _RATE_KEY, "left"), changed=count_if(is_changed)
        )
        changes = compared.frame.filter(is_changed)
        target.replace_rows(changes.select(*RATE_PARTITIONS, *_RATE_KEY), changes)
        entry.row_count = compared.metrics["changed"]

    action = (
        when(col("old_value").isNull(), "inserted")
        .when(is_changed, "revised")
        .otherwise("confirmed")
    )
    retained = (
        target.read()
        .join(incoming, _RATE_KEY, "left_anti")
        .select(*_RATE_KEY, "value", "value", lit("kept"))
    )
    return compared.frame.select(
        *_RATE_KEY, "value", "old_value", action.alias("action")
    ).union(retained)


def _get_latest_values(df: DataFrame, *order_cols: str) -> DataFrame:
    """Return the latest non-null value per series and date by ``order_cols``, breaking ties by greatest value."""
    latest_value = F.max(struct(*order_cols, "value"))["value"]
    return with_rate_partitions(
        df.dropna(subset="value").groupBy(*_RATE_KEY).agg(latest_value.alias("value"))
    )
