"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidepeg.sinks.table import Table
from tidepeg.sources.inputs import SCHEMAS

parse_ts = datetime.fromisoformat

# Low thresholds that make Spark shuffle and partition small tables as it would large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.shuffle.partitions": "32",
}


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def _strip_timezones(table: pa.Table) -> pa.Table:
    dtypes = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, dtypes, strict=True)))


def write_tables(folder: Path, tables: Mapping[str, list]) -> str:
    """Write all input tables to a folder as Parquet. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _strip_timezones(make_arrow_table(name, tables.get(name, []))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    """Return sorted row tuples. Floats are compared last so rounding error can't reorder otherwise distinct rows."""
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    tuples = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        tuples, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all or selected columns as sorted tuples, with timestamps in naive UTC. Nulls sort first."""
    return _to_sorted_tuples(
        _strip_timezones((df.select(*columns) if columns else df).toArrow())
    )


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a folder."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM read_parquet('{folder}/{table}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    return _to_sorted_tuples(run_sql(folder, sql))


def assert_same_table(
    df: DataFrame, expected: pa.Table, **rounding_units: float
) -> None:
    """Assert equal columns, types and rows, allowing for floating-point error from summation order.

    That error can make a sum at a rounding midpoint round the other way. Columns in ``rounding_units`` may therefore
    differ by exactly the given unit, with at most one such mismatch per twenty rows.
    """
    actual = _strip_timezones(df.toArrow())
    assert actual.schema == _strip_timezones(expected).schema
    assert actual.num_rows == expected.num_rows
    rounding_mismatches = 0
    for row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected), strict=True
    ):
        for name, a, b in zip(actual.column_names, row, expected_row, strict=True):
            if not (isinstance(a, float) and isinstance(b, float)):
                assert a == b, f"{name}: {row} != {expected_row}"
            elif not math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9):
                assert math.isclose(
                    abs(a - b), rounding_units.get(name, 0), rel_tol=1e-3
                ), f"{name}: {row} != {expected_row}"
                rounding_mismatches += 1
    assert rounding_mismatches <= actual.num_rows / 20


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. Once this DataFrame instance has executed, it is the final adaptive plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def read_csv_lines(export_dir: str, partition_glob: str, header: str) -> list[str]:
    """Read the data lines of CSV files in the matching partitions, in file order, asserting each file's header."""
    lines = []
    for file in sorted(Path(export_dir).glob(f"{partition_glob}/*.csv")):
        actual_header, *data_lines = file.read_text(encoding="utf-8").splitlines()
        assert actual_header == header
        lines += data_lines
    return lines


@contextmanager
def _simulate_crash(table_name: str, after_write: bool) -> Iterator[None]:
    """Simulate a process crash at the first write to the given table and assert that the block fails."""
    original_write = Table.write

    def write_or_crash(table, *args, **kwargs):
        if table.name != table_name:
            return original_write(table, *args, **kwargs)
        if after_write:
            original_write(table, *args, **kwargs)
        raise RuntimeError("the job was stopped")

    with patch.object(Table, "write", write_or_crash), pytest.raises(
        Exception, match="the job was stopped"
    ):
        yield


crash_before_write = partial(_simulate_crash, after_write=False)
crash_after_write = partial(_simulate_crash, after_write=True)
