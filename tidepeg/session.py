"""Spark session configuration that the library relies on."""

import warnings
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADVISORY_PARTITION_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_SKEW_JOIN_CONFIG_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.skewJoin.enabled",
)
# Above this partition count Spark reports only the average shuffle block size, which hides skew, unless the skew
# factor is set to record accurate sizes for blocks larger than that multiple of the median.
_HIGHLY_COMPRESSED_PARTITION_THRESHOLD = 2000
_ACCURATE_BLOCK_SKEWED_FACTOR = "spark.shuffle.accurateBlockSkewedFactor"

# Defaults, applied only to keys that the session has not set.
TUNING_CONFIG = {
    # Split skewed join keys across tasks even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let cached plans coalesce small partitions; otherwise a small export writes one file per partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Sketches have a fixed size, so many fit in the hash table before sort-based aggregation is worthwhile.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep streaming state on disk instead of on the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state partition preallocates 4 MB of disk on each job start, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Task sizing is up to the session's owner, so these defaults apply only to sessions that the library builds.
SIZING_CONFIG = {
    # Skew detection uses compressed sizes, and rows that share a key compress far better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    ADVISORY_PARTITION_SIZE: "16m",
}

# For writes to many partition directories, where the cost comes from opening files rather than from data size.
MAX_PARALLELISM_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# Static configuration that must be set before the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    _ACCURATE_BLOCK_SKEWED_FACTOR: "5",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and iterative jobs run more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC, used for all day and hour boundaries, and apply the tuning defaults."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    _apply_config_defaults(spark, TUNING_CONFIG)
    _warn_if_skew_handling_disabled(spark)
    return spark


def _apply_config_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _warn_if_skew_handling_disabled(spark: SparkSession) -> None:
    """Warn if the session's configuration prevents adaptive query execution (AQE) from splitting skewed joins."""
    missing_settings = [
        f"{key}=true"
        for key in _SKEW_JOIN_CONFIG_KEYS
        if spark.conf.get(key).lower() != "true"
    ]
    if get_fixed_partition_count(
        spark
    ) > _HIGHLY_COMPRESSED_PARTITION_THRESHOLD and not spark.conf.get(
        _ACCURATE_BLOCK_SKEWED_FACTOR, None
    ):
        missing_settings.append(
            f"{_ACCURATE_BLOCK_SKEWED_FACTOR}={_STARTUP_CONFIG[_ACCURATE_BLOCK_SKEWED_FACTOR]}"
        )
    if missing_settings:
        warnings.warn(
            f"Hot join keys may stay in one task. Start the session with {', '.join(missing_settings)}.",
            stacklevel=3,
        )


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session and configure it. If ``master`` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("tidepeg").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_config_defaults(spark, SIZING_CONFIG)
    return configure(spark)


@contextmanager
def override_config(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides, which apply to the clone's file scans whenever they are executed."""
    cloned_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **values,
    }.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where AQE cannot choose one, such as streaming state or a cached layout.

    This is ``spark.sql.shuffle.partitions``, or one partition per core in local mode if that is unset.
    """
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
