"""File-based streaming sources and replay of stored tables through streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepeg.scratch import ScratchDirectory


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files with a declared schema."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def deliver(self, df: DataFrame) -> None:
        """Append the rows to the source directory as new files."""
        df.write.parquet(self.folder, mode="append", compression="zstd")

    def stream(self, max_batch_bytes: int = 256 * 2**30) -> DataFrame:
        """Read the directory as a stream, processing any backlog in micro-batches of about ``max_batch_bytes``."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        return reader.parquet(self.folder)


def replay(
    df: DataFrame,
    arrival_order: Column,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from stored rows, in ``num_batches`` similar-sized batches by ascending ``arrival_order``.

    ``arrival_order`` must be a non-null integer column. The query starts after each batch is written and stops once
    it has caught up, so it resumes from its checkpoint for every subsequent batch.
    """
    percentiles = [index / num_batches for index in range(num_batches)]
    batch_starts = sorted(
        set(df.agg(percentile_approx(arrival_order, percentiles)).first()[0] or ())
    )
    with ScratchDirectory(df.sparkSession) as scratch_dir:
        source = ParquetStreamSource(df.sparkSession, scratch_dir.path, df.schema)
        for lower_bound, upper_bound in pairwise([None, *batch_starts[1:], None]):
            batch_df = (
                df if lower_bound is None else df.filter(arrival_order >= lower_bound)
            )
            source.deliver(
                batch_df
                if upper_bound is None
                else batch_df.filter(arrival_order < upper_bound)
            )
            start_query(source.stream()).awaitTermination()
