"""Export and load labelled USDT transfers for a single period or a table of requests."""

import logging
import math
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    to_date,
    when,
)

from tidepeg.functions.text import sanitize_folder_name, normalize_tag
from tidepeg.functions.times import (
    DAY,
    SECOND_FORMAT,
    as_utc,
    chunk_number,
    chunk_start,
    timestamp_literal,
)
from tidepeg.operators.flow_requests import DEFAULT_FLOW_TABLE, parse_flow_requests
from tidepeg.operators.joins import period_join
from tidepeg.operators.labels import label_transfers
from tidepeg.operators.ordering import sort_with_salt
from tidepeg.operators.transfers import filter_by_period, filter_by_token
from tidepeg.scratch import cached, materialize
from tidepeg.sinks.csv_export import export_csv, export_headers, read_export
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.sources.inputs import column_names, conform_to_schema

log = logging.getLogger(__name__)

FLOW_SCHEMA = (
    "date timestamp, date_utc string, tx_hash string, from_address string, from_entity string, to_address string,"
    " to_entity string, usdt_amount double, label string"
)
FLOW_EXPORT = "usdt_flows"
EXPORT_SCHEMA = (
    "date timestamp, tx_hash string, from_address string, from_entity string, to_address string, to_entity string,"
    " usdt_amount double"
)
_PARTITION_SCHEMA = "tag string, period string, chunk_date date"
EXPORT_COLUMNS = column_names(EXPORT_SCHEMA)
EXPORT_PARTITION_COLUMNS = column_names(_PARTITION_SCHEMA)


@dataclass(frozen=True)
class FlowRequest:
    """A request to export an inclusive period of transfers under a tag and, if ``upload``, load them into a table."""

    start: datetime
    end: datetime
    tag: str
    table: str = DEFAULT_FLOW_TABLE
    upload: bool = True


@dataclass(frozen=True)
class _ExportResult:
    """The total number of exported rows and a lazily evaluated ``row_count`` per chunk."""

    rows: int
    chunks: DataFrame


def flow_tables(warehouse: Warehouse) -> Table:
    """Return all flow tables as one dataset partitioned by ``table``, so a single write can target several."""
    schema = f"{FLOW_SCHEMA}, table string, {_PARTITION_SCHEMA}"
    return warehouse.table("usdt_flows", schema, ("table", *EXPORT_PARTITION_COLUMNS))


def read_flows(
    warehouse: Warehouse, table: str = DEFAULT_FLOW_TABLE, *, with_chunks: bool = False
) -> DataFrame:
    """Read one flow table, optionally with the ``chunk_date`` partition as the first column."""
    flows = (
        flow_tables(warehouse)
        .read()
        .filter(col("table") == sanitize_folder_name(lit(table)))
    )
    return conform_to_schema(
        flows, f"chunk_date date, {FLOW_SCHEMA}" if with_chunks else FLOW_SCHEMA
    )


def read_flow_export(warehouse: Warehouse) -> DataFrame:
    """Read all exported chunks, including the ``tag``, ``period`` and ``chunk_date`` partition columns."""
    schema = f"{EXPORT_SCHEMA}, {_PARTITION_SCHEMA}"
    return read_export(warehouse.spark, warehouse.export_folder(FLOW_EXPORT), schema)


def with_date_text(flows: DataFrame) -> DataFrame:
    """Add ``date_utc``, the formatted string that the flow table stores alongside the timestamp."""
    return flows.withColumn("date_utc", date_format("date", SECOND_FORMAT))


def load_flow_period(
    transfers: DataFrame, labels: DataFrame, warehouse: Warehouse, request: FlowRequest
) -> int:
    """Export a period's flows as a single chunk, append them to the request's table and return the row count."""
    routing_columns = _build_routing_columns(request, daily=False)
    routed = filter_by_period(
        filter_by_token(transfers), request.start, request.end
    ).withColumns(routing_columns)
    with _write_flows(
        _with_chunk_date(routed), labels, warehouse, "append"
    ) as export_result:
        row_count = export_result.rows
    if not row_count:
        _export_empty(warehouse.spark.range(1).withColumns(routing_columns), warehouse)
    log.info("Flows tagged %r: %d rows", request.tag, row_count)
    return row_count


def load_flow_days(
    transfers: DataFrame,
    labels: DataFrame,
    warehouse: Warehouse,
    request: FlowRequest,
    redo: Collection[date] = (),
    chunks_per_job: int = 31,
) -> dict[date, int]:
    """Export and load a period's flows in 24-hour chunks, and return the row count of each chunk written.

    Chunks are processed in batches of up to ``chunks_per_job``, so an interruption loses at most one batch. A chunk
    is complete once its table partition exists; the partition is committed atomically after the export. Completed
    chunks are skipped, so rerunning an interrupted load resumes it. Chunks listed in ``redo`` are overwritten.
    """
    routing_columns = _build_routing_columns(request, daily=True)
    start = as_utc(request.start)
    end = as_utc(request.end)
    completed_dates = _get_stored_chunk_dates(warehouse, routing_columns).difference(
        redo
    )
    chunk_starts = (
        start + chunk_no * DAY for chunk_no in range(math.ceil((end - start) / DAY))
    )
    pending_chunks = [
        chunk for chunk in chunk_starts if chunk.date() not in completed_dates
    ]
    row_counts: dict[date, int] = {}
    for offset in range(0, len(pending_chunks), chunks_per_job):
        batch = pending_chunks[offset : offset + chunks_per_job]
        routed = _with_chunk_date(
            filter_by_period(
                filter_by_token(transfers), batch[0], min(batch[-1] + DAY, end)
            ).withColumns(routing_columns)
        )
        batch_transfers = routed.filter(
            col("chunk_date").isin([chunk.date() for chunk in batch])
        )
        with _write_flows(
            batch_transfers, labels, warehouse, "replace_partitions"
        ) as export_result:
            for _, chunk_date, row_count in sorted(export_result.chunks.collect()):
                log.info(
                    "Flows tagged %r, chunk %s: %d rows",
                    request.tag,
                    chunk_date,
                    row_count,
                )
                row_counts[chunk_date] = row_count
    return row_counts


def run_flow_requests(
    raw_requests: DataFrame,
    transfers: DataFrame,
    labels: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Process a table of raw requests in a single scan of the transfers and report output counts per request.

    Invalid requests are reported with zero counts and do not fail the others.
    """
    requests = parse_flow_requests(raw_requests).fillna("", ["label"])
    period = concat_ws(
        "_request_", _period_name(col("start_ts"), col("end_ts")), "request_id"
    )
    routes = requests.filter("valid").withColumns(
        {
            "table": sanitize_folder_name(col("target_table")),
            "tag": sanitize_folder_name(col("label")),
            "period": period,
        }
    )
    routed = period_join(
        filter_by_token(transfers),
        routes,
        col("block_timestamp"),
        col("start_ts"),
        col("end_ts"),
    )
    with _write_flows(
        _with_chunk_date(routed), labels, warehouse, "append"
    ) as export_result:
        count_aggs = F.sum("row_count").alias("row_count"), count("*").alias("chunks")
        period_counts = materialize(
            export_result.chunks.groupBy("period").agg(*count_aggs)
        )
    _export_empty(
        routes.filter(~col("daily")).join(period_counts, "period", "left_anti"),
        warehouse,
    )
    summary = (
        requests.withColumn("period", period)
        .join(period_counts, "period", "left")
        .fillna(0, ["row_count", "chunks"])
    )
    return warehouse.report(
        "flow_requests",
        summary.select(
            "request_id",
            "valid",
            "label",
            "target_table",
            "row_count",
            when(col("valid") & ~col("daily"), 1)
            .otherwise(col("chunks"))
            .alias("exports"),
            when(col("upload"), col("row_count")).otherwise(0).alias("uploaded_rows"),
        ),
    )


def _period_name(start: Column, end: Column) -> Column:
    return concat_ws(
        "_to_",
        date_format(start, "yyyyMMdd_HHmmss"),
        date_format(end, "yyyyMMdd_HHmmss"),
    )


def _build_routing_columns(request: FlowRequest, daily: bool) -> dict[str, Column]:
    """Build the columns that determine a request's chunking and output partitions."""
    start = timestamp_literal(request.start)
    end = timestamp_literal(request.end)
    label = normalize_tag(lit(request.tag))
    return {
        "start_ts": start,
        "end_ts": end,
        "daily": lit(daily),
        "upload": lit(request.upload),
        "label": label,
        "table": sanitize_folder_name(lit(request.table)),
        "tag": sanitize_folder_name(label),
        "period": concat(_period_name(start, end), lit("_daily" if daily else "")),
    }


def _get_stored_chunk_dates(
    warehouse: Warehouse, routing_columns: dict[str, Column]
) -> set[date]:
    stored_flows = flow_tables(warehouse).read()
    for partition_column in ("table", "tag", "period"):
        stored_flows = stored_flows.filter(
            col(partition_column) == routing_columns[partition_column]
        )
    return {
        row.chunk_date for row in stored_flows.select("chunk_date").distinct().collect()
    }


def _with_chunk_date(routed: DataFrame) -> DataFrame:
    """Add ``chunk_date``. A non-daily period is a single chunk; rows in a zero-length daily period are dropped."""
    start = col("start_ts")
    end = col("end_ts")
    daily = col("daily")
    chunk_no = when(
        daily, chunk_number(col("block_timestamp"), start, end, DAY)
    ).otherwise(0)
    return routed.filter(~daily | (start < end)).withColumn(
        "chunk_date", to_date(chunk_start(chunk_no, start, DAY))
    )


@contextmanager
def _write_flows(
    routed: DataFrame, labels: DataFrame, warehouse: Warehouse, table_mode: str
) -> Iterator[_ExportResult]:
    """Label routed transfers, export them to CSV and write rows flagged ``upload`` to the flow tables.

    Both outputs reuse one salted sort by partition columns and time, which distributes large chunks across tasks.
    """
    flows = label_transfers(routed, labels).select(
        *EXPORT_COLUMNS, *EXPORT_PARTITION_COLUMNS, "table", "label", "upload"
    )
    with cached(
        sort_with_salt(flows, [*EXPORT_PARTITION_COLUMNS, "date"])
    ) as sorted_flows:
        observation = Observation()
        export_df = sorted_flows.select(
            *EXPORT_COLUMNS, *EXPORT_PARTITION_COLUMNS
        ).observe(observation, count("*").alias("rows"))
        export_csv(
            export_df,
            warehouse.export_folder(FLOW_EXPORT),
            EXPORT_PARTITION_COLUMNS,
            ["date"],
            "replace_partitions",
        )
        flow_tables(warehouse).write(
            with_date_text(sorted_flows.filter("upload")), table_mode, clustered=True
        )
        yield _ExportResult(
            observation.get["rows"],
            sorted_flows.groupBy("period", "chunk_date").agg(
                count("*").alias("row_count")
            ),
        )


def _export_empty(routes: DataFrame, warehouse: Warehouse) -> None:
    partitions = routes.withColumn("chunk_date", to_date("start_ts")).select(
        *EXPORT_PARTITION_COLUMNS
    )
    export_headers(partitions, warehouse.export_folder(FLOW_EXPORT), EXPORT_COLUMNS)
