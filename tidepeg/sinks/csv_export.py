"""Partitioned CSV exports with header rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidepeg.functions.times import SECOND_FORMAT
from tidepeg.session import get_fixed_partition_count, clone_session
from tidepeg.sinks.table import WRITE_MODES

# Use RFC 4180 quoting, which spreadsheets and pandas expect, and preserve whitespace.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": SECOND_FORMAT,
}

# Spark reads quoted empty strings as null unless they are mapped to a sentinel value.
_EMPTY_STRING_SENTINEL = "\0empty\0"

# Exports are mostly small files, one per directory. By default Spark lists each directory in a separate task, adds
# a 4 MB open cost per file when packing tasks, and allocates buffers of a million characters per file.
_PARTITION_DISCOVERY_PARALLELISM = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_SMALL_FILES_CONFIG = {"spark.sql.files.openCostInBytes": "64k"}
_BUFFERED_CHARACTERS = 16_384


def export_csv(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    sort_cols: Sequence[str],
    mode: str,
    *,
    header: bool = True,
) -> None:
    """Write a DataFrame as CSV partitioned by ``partition_cols``, with each file sorted by ``sort_cols``.

    If the input is already sorted by ``partition_cols`` and ``sort_cols``, a large partition is split across tasks
    and reading its files in name order preserves the sort order.
    """
    save_mode, overwrite_mode = WRITE_MODES[mode]
    df.sortWithinPartitions(*partition_cols, *sort_cols).write.save(
        path,
        "csv",
        save_mode,
        list(partition_cols),
        header=header,
        partitionOverwriteMode=overwrite_mode,
        **_CSV_OPTIONS,
    )


def export_headers(partitions_df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write a header-only file to each given partition to indicate that the export found no rows."""
    headers_df = partitions_df.select("*", *[lit(name).alias(name) for name in columns])
    export_csv(
        headers_df, path, partitions_df.columns, (), "replace_partitions", header=False
    )


def read_export(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all files of an export as one DataFrame. The scan fails if a header does not match the schema."""
    struct_type = StructType.fromDDL(schema)
    validation_options = {"header": True, "enforceSchema": False, "mode": "FAILFAST"}
    buffer_options = {
        "inputBufferSize": _BUFFERED_CHARACTERS,
        "maxColumns": len(struct_type) + 1,
    }
    reader = clone_session(
        spark,
        {
            **_SMALL_FILES_CONFIG,
            _PARTITION_DISCOVERY_PARALLELISM: str(get_fixed_partition_count(spark)),
        },
    ).read
    df = reader.load(
        path,
        "csv",
        struct_type,
        multiLine=True,
        emptyValue=_EMPTY_STRING_SENTINEL,
        **validation_options,
        **buffer_options,
        **_CSV_OPTIONS,
    )
    # The union rebinds the result to the caller's session, whose config then applies to everything but the scan.
    return (
        spark.createDataFrame([], df.schema)
        .limit(0)
        .union(df)
        .replace(_EMPTY_STRING_SENTINEL, "")
    )
