"""Load audit log with one row per run, regardless of outcome."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, greatest, lit

from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse


@dataclass
class AuditEntry:
    """The outcome of a table load. ``status`` is ``success``, ``skipped`` or ``failed``."""

    table_name: str
    start_date: date | None = None
    end_date: date | None = None
    row_count: int = 0
    status: str = "success"
    error_message: str | None = None


def get_audit_table(warehouse: Warehouse) -> Table:
    """Return the warehouse's load audit table, which is created on first write."""
    return warehouse.table(
        "load_audit_log",
        "run_no int, project_id string, dataset_id string, table_name string, start_date string, end_date string,"
        " row_count bigint, status string, error_message string, load_time timestamp",
    )


def append_audit(warehouse: Warehouse, entry: AuditEntry) -> None:
    """Append the entry with the next run number. ``load_time`` never decreases, even with clock drift."""
    table = get_audit_table(warehouse)
    values = {
        "project_id": warehouse.project_id,
        "dataset_id": warehouse.dataset_id,
        **asdict(entry),
    }
    run_metadata_df = table.read().agg(
        (count("*") + 1).alias("run_no"),
        greatest(F.max("load_time"), current_timestamp()).alias("load_time"),
    )
    table.write(
        run_metadata_df.withColumns(
            {name: lit(value) for name, value in values.items()}
        )
    )


@contextmanager
def audit_load(warehouse: Warehouse, table_name: str) -> Iterator[AuditEntry]:
    """Yield an audit entry for the caller to populate and write it on exit. Exceptions are recorded and re-raised."""
    entry = AuditEntry(table_name)
    try:
        yield entry
    except BaseException as error:
        entry.status, entry.error_message = "failed", f"{type(error).__name__}: {error}"
        raise
    finally:
        append_audit(warehouse, entry)
