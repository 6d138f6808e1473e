"""Intermediate results persisted to shared storage so that they survive executor loss.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. Unlike an RDD checkpoint, this preserves
column pruning and gives the planner accurate size statistics, so it only broadcasts results that are small.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tidepeg.session import is_local


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidepeg-"))
    return sc.getCheckpointDir()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Supports any file system the cluster can read."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's immediate children."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ScratchDirectory:
    """A temporary directory under the scratch root, deleted on ``discard``, context exit or application shutdown."""

    def __init__(self, spark: SparkSession):
        self.path = f"{get_scratch_root(spark)}/tidepeg-{uuid.uuid4().hex}"
        self._file_system, self._location = resolve_hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def put(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its path."""
        file_path = self._file_system.makeQualified(self._location.suffix(f"/{name}"))
        with closing(self._file_system.create(file_path)) as stream:
            stream.write(content)
        return file_path.toString()

    def discard(self) -> None:
        """Delete the directory and its contents."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


class Staged(ScratchDirectory):
    """A DataFrame materialized to a scratch directory and readable as ``frame`` until discarded.

    The row count (``rows``) and the named aggregates in ``metrics`` are observed during the write, avoiding a
    second pass. The result is read back through ``spark``, which defaults to the DataFrame's own session.
    """

    def __init__(
        self, frame: DataFrame, spark: SparkSession | None = None, **metrics: Column
    ):
        spark = spark or frame.sparkSession
        super().__init__(spark)
        observation = Observation()
        metric_exprs = [
            expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
        ]
        frame.observe(observation, *metric_exprs).write.parquet(
            self.path, mode="append"
        )
        self.metrics = observation.get
        self.rows: int = self.metrics["rows"]
        self.frame: DataFrame = spark.read.schema(frame.schema).parquet(self.path)

    def replaced_by(self, frame: DataFrame, **metrics: Column) -> "Staged":
        """Stage a replacement, which may be derived from this result, and then discard this one."""
        replacement = Staged(frame, **metrics)
        self.discard()
        return replacement


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage. The result is readable until the application exits."""
    return Staged(frame).frame


def union_materialized(parts: Sequence[Staged]) -> DataFrame:
    """Union staged results that share a schema in a single scan, keeping the plan small for any number of inputs."""
    first_df = parts[0].frame
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *[part.path for part in parts]
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Unlike staging, this preserves partitioning, order and lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
