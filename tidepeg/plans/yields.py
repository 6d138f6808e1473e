"""The incremental, audited load of the daily rates table."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, lit, when

from tidepeg.functions.parsing import parse_iso_date
from tidepeg.operators.series import (
    CORE_SERIES,
    FIRST_DAY,
    align_series,
    get_invalid_date_rows,
    clean_observations,
    forward_fill,
)
from tidepeg.operators.spreads import CORE_SPREADS, add_spreads, spread_column_name
from tidepeg.sinks.audit import AuditEntry, audit_load
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse

log = logging.getLogger(__name__)

YIELDS_TABLE = "daily_treasury_yields"


@dataclass(frozen=True)
class PanelLayout:
    """The series and the (long, short) spreads that make up the columns of the rates table."""

    series: tuple[str, ...] = CORE_SERIES
    spreads: tuple[tuple[str, str], ...] = CORE_SPREADS

    @property
    def columns(self) -> list[str]:
        names = [name.lower() for name in self.series] + [
            spread_column_name(*pair) for pair in self.spreads
        ]
        return list(dict.fromkeys(names))


DEFAULT_LAYOUT = PanelLayout()


@dataclass(frozen=True)
class YieldLoadResult:
    """The result of a run: its audit entry, the series with no data, and the count of rows with invalid dates."""

    audit: AuditEntry
    missing_series: tuple[str, ...] = ()
    bad_date_rows: int = 0


def yields_table(
    warehouse: Warehouse, layout: PanelLayout = DEFAULT_LAYOUT, name: str = YIELDS_TABLE
) -> Table:
    """Return the rates table. Each run writes one partition atomically."""
    value_fields = [f"`{column}` double" for column in layout.columns]
    return warehouse.table(
        name,
        ", ".join(["date date", *value_fields, "load_start date"]),
        ("load_start",),
    )


def get_latest_date(df: DataFrame) -> date | None:
    """Return a table's high-water mark: its maximum ``date``, or None if it is empty."""
    return df.agg(F.max("date")).first()[0]


def build_yield_panel(
    observations: DataFrame,
    start: date,
    end: date,
    layout: PanelLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build a wide table of the series and their spreads, from start to end inclusive.

    Each series is forward-filled using only values inside the range, before the series are aligned. A series
    without data, or a spread without operands, gets a null column so that the table's schema never changes.
    """
    in_range = observations.filter(
        col("series_id").isin(*layout.series)
        & col("date").between(start.isoformat(), end.isoformat())
    )
    panel = add_spreads(
        align_series(forward_fill(clean_observations(in_range)), layout.series),
        layout.spreads,
    )
    return panel.withColumns(
        {
            name: lit(None).cast("double")
            for name in layout.columns
            if name not in panel.columns
        }
    )


def load_yields(
    observations: DataFrame,
    warehouse: Warehouse,
    today: date | None = None,
    layout: PanelLayout = DEFAULT_LAYOUT,
    target: Table | None = None,
) -> YieldLoadResult:
    """Append the dates after the latest stored one, through today, and audit the run.

    The watermark comes from the target table itself, so a failed or interrupted run can simply be retried.
    """
    target = target or yields_table(warehouse, layout)
    today = today or datetime.now(UTC).date()
    with audit_load(warehouse, target.name) as entry:
        watermark = get_latest_date(target.read())
        start = watermark + timedelta(days=1) if watermark else FIRST_DAY
        entry.start_date, entry.end_date = start, today
        if start > today:
            entry.status = "skipped"
            return YieldLoadResult(entry)
        selected = observations.filter(col("series_id").isin(*layout.series))
        missing_series, invalid_date_count = _check_source(
            selected, layout.series, start, today
        )
        if invalid_date_count:
            warehouse.report(
                f"bad_dates/{target.name}", get_invalid_date_rows(selected)
            )
        panel = (
            build_yield_panel(observations, start, today, layout)
            .orderBy("date")
            .withColumn("load_start", lit(start))
        )
        entry.row_count = target.write(panel, "replace_partitions", clustered=True)
        return YieldLoadResult(entry, missing_series, invalid_date_count)


def _check_source(
    observations: DataFrame, series: tuple[str, ...], start: date, end: date
) -> tuple[tuple[str, ...], int]:
    """Log and return the series with no value in the range and the count of rows with invalid dates."""
    parsed_date = parse_iso_date(col("date"))
    has_value = parsed_date.between(start, end) & col("value").isNotNull()
    present_series_agg = collect_set(when(has_value, col("series_id")))
    present_series, invalid_date_count = observations.agg(
        present_series_agg, count_if(parsed_date.isNull())
    ).first()
    missing_series = tuple(name for name in series if name not in present_series)
    if missing_series:
        log.warning(
            "No data from %s to %s for %s", start, end, ", ".join(missing_series)
        )
    if invalid_date_count:
        log.warning(
            "%d observations were left out because their date is not valid",
            invalid_date_count,
        )
    return missing_series, invalid_date_count
