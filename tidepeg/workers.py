"""Utilities for running the library's Python code on Spark executors."""

import io
import zipfile
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession

from tidepeg.scratch import ScratchDirectory

_LIBRARY_ARCHIVE_NAME = "tidepeg-library.zip"


def distribute_library(spark: SparkSession) -> None:
    """Distribute this library to the executors via the shared scratch directory, once per application."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_LIBRARY_ARCHIVE_NAME) for name in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    spark.sparkContext.addPyFile(
        ScratchDirectory(spark).put(_LIBRARY_ARCHIVE_NAME, buffer.getvalue())
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate Arrow record batches into batches of at least ``target_rows`` rows. The last may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.concat_batches(buffer)
