"""Root directory for tables, exports, reports and streaming checkpoints."""

import logging
import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tidepeg.scratch import ScratchDirectory, list_directory
from tidepeg.session import configure
from tidepeg.sinks.table import Table

log = logging.getLogger(__name__)

_TABLE_NAME = re.compile(r"\w[\w.-]*(/\w[\w.-]*)*", re.ASCII)
_MAX_LOGGED_FINDINGS = 10


@dataclass(frozen=True)
class Warehouse:
    """Output locations under one root. ``project_id`` and ``dataset_id`` identify it in the load audit log."""

    spark: SparkSession
    root: str
    project_id: str = "tidepeg"
    dataset_id: str = "default"
    format: str = "parquet"

    def __post_init__(self) -> None:
        configure(self.spark)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse under the shared scratch root. It is deleted when the application exits."""
        return cls(spark, ScratchDirectory(spark).path)

    def table(
        self, name: str, schema: str, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Return a table in this warehouse. The name must be a plain relative path to prevent path traversal."""
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"{name!r} is not a valid table name.")
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, self.format
        )

    def export_folder(self, name: str) -> str:
        """Return the output directory for the named CSV export."""
        return f"{self.root}/exports/{name}"

    def checkpoint_folder(self, name: str) -> str:
        """Return the checkpoint location for the streaming query that maintains the named table."""
        return f"{self.root}/checkpoints/{name}"

    def report(self, name: str, findings_df: DataFrame) -> DataFrame:
        """Write a job's findings to a timestamped directory alongside earlier runs, and return the stored rows.

        A report can be as large as its input, so only the row count and the first few rows are logged.
        """
        schema = ", ".join(
            f"`{column}` {dtype}" for column, dtype in findings_df.dtypes
        )
        table = self.table(
            f"reports/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}", schema
        )
        row_count = table.write(findings_df)
        report_df = table.read()
        if log.isEnabledFor(logging.INFO):
            preview = "".join(
                f"\n  {row.asDict()}" for row in report_df.take(_MAX_LOGGED_FINDINGS)
            )
            log.info("%s: %d rows in %s%s", name, row_count, table.path, preview)
        return report_df

    def read_report(self, name: str) -> DataFrame:
        """Read the latest run of the named report."""
        report_dir = f"{self.root}/reports/{name}"
        return self.spark.read.load(
            f"{report_dir}/{max(list_directory(self.spark, report_dir))}", self.format
        )
