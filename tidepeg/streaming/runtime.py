"""Shared utilities for streaming jobs: triggers, watermarks for deduplication and micro-batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidepeg.scratch import Staged
from tidepeg.session import (
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
    override_config,
)
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job. Intervals are strings such as ``30 seconds`` or ``14 days``.

    ``every`` is the processing-time trigger interval. If unset, the job processes all available data and stops; the
    next run resumes from the checkpoint.

    ``max_lateness`` is the watermark delay, for sources that guarantee bounded lateness. Older state is evicted and
    rows that exceed the delay are dropped. If unset, all late rows are processed and state stays on executor disks.

    ``state_partitions`` cannot be changed after a job's first run, so size it for the expected state growth.
    """

    every: str | None = None
    max_lateness: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW = StreamOptions()


def apply_watermark(
    stream: DataFrame, event_time_col: str, options: StreamOptions
) -> DataFrame:
    """Apply a watermark to the stream if ``options.max_lateness`` is set."""
    return (
        stream.withWatermark(event_time_col, options.max_lateness)
        if options.max_lateness
        else stream
    )


def start(
    writer: DataStreamWriter, warehouse: Warehouse, table: Table, options: StreamOptions
) -> StreamingQuery:
    """Start a query with the given options, using the target table's checkpoint location."""
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    num_partitions = options.state_partitions or get_fixed_partition_count(
        warehouse.spark
    )
    with override_config(warehouse.spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        return writer.trigger(**trigger).start(
            checkpointLocation=warehouse.checkpoint_folder(table.name)
        )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    options: StreamOptions,
    write_batch: Callable[[DataFrame, int], object],
    *,
    stage_first: bool = True,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` with each micro-batch and its ID.

    The last batch may be replayed after a restart, so ``write_batch`` must be idempotent. Each batch is staged first
    so that its stateful operators run only once and ``write_batch`` reads it in the warehouse's Spark session. There,
    adaptive query execution can split skewed keys, which it cannot do inside a stateful query.

    ``stage_first`` can be disabled if ``write_batch`` consumes the batch only once, writing all of it to a table. In
    that case it also receives empty batches.
    """

    def stage_and_write(batch: DataFrame, batch_id: int) -> None:
        with Staged(batch, warehouse.spark) as staged:
            if staged.rows:
                write_batch(staged.frame, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        stage_and_write if stage_first else write_batch
    )
    return start(writer, warehouse, table, options)
