"""Ingestion of the landing zone. Invalid files and records are quarantined with a reason instead of failing the job.

Observations, flows and CSV candles are appended idempotently by file and position, so any subset of files can be
reprocessed. Catalogues, trades and candles depend on file arrival order, so they are rebuilt from all the input
files. The quarantine holds the errors from the most recent read of each file.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct, to_json, trunc

from tidepeg.functions.text import sanitize_folder_name
from tidepeg.operators.bars import MARKET_KEY, OHLCV
from tidepeg.operators.flow_requests import DEFAULT_FLOW_TABLE
from tidepeg.operators.series import FIRST_DAY
from tidepeg.plans.flows import flow_tables, read_flows, with_date_text
from tidepeg.plans.markets import BAR_SCHEMA
from tidepeg.scratch import Staged
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.sources import landed

log = logging.getLogger(__name__)

ARRIVAL_ORDER = ("landed_at", "file_id", "position")

_RECORD_KEY = ("file_id", "position")


def quarantined_files_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid landed files and their rejection reasons."""
    schema = "file_id bigint, reason string, kind string, landed_month date"
    return warehouse.table("quarantine/landed_files", schema, ("kind", "landed_month"))


def quarantined_records_table(warehouse: Warehouse) -> Table:
    """Return the table of invalid records from otherwise valid files, stored as JSON with their rejection reasons."""
    schema = "file_id bigint, position int, reason string, record string, kind string, landed_month date"
    return warehouse.table(
        "quarantine/landed_records", schema, ("kind", "landed_month")
    )


def ingest_observations(
    files: DataFrame,
    warehouse: Warehouse,
    series: Sequence[str] = (),
    start: date = FIRST_DAY,
    end: date = date.max,
) -> DataFrame:
    """Append new observations from start to end for the given series (all by default), and return the table."""
    schema = "file_id bigint, position int, series_id string, date date, value double"
    table = warehouse.table("landed_observations", schema)
    with stage_and_validate(
        landed.parse_observations(files),
        warehouse,
        "observations",
        landed.extract_observation_records,
    ) as records:
        selected = records.filter(col("series_id").isin(*series)) if series else records
        table.write(
            selected.filter(col("date").between(start, end)).join(
                table.read(), list(_RECORD_KEY), "left_anti"
            )
        )
    return table.read()


def ingest_flows(
    files: DataFrame, warehouse: Warehouse, table: str = DEFAULT_FLOW_TABLE
) -> DataFrame:
    """Append the flow extracts to a flow table, chunked by landing month, and return that table."""
    routing_cols = {"table": sanitize_folder_name(lit(table)), "period": lit("landed")}
    chunk_cols = {
        "tag": sanitize_folder_name(col("label")),
        "chunk_date": trunc("landed_at", "month"),
    }
    # Each row also stores its source file and position. Readers of the flow table do not see these lineage columns.
    lineage_table = replace(
        flow_tables(warehouse),
        schema=f"file_id bigint, position int, {flow_tables(warehouse).schema}",
    )
    existing = lineage_table.read().filter(
        (col("table") == routing_cols["table"])
        & (col("period") == routing_cols["period"])
    )
    with stage_and_validate(landed.parse_flows(files), warehouse, "flows") as extracts:
        new_records = landed.extract_flow_records(extracts).join(
            existing, list(_RECORD_KEY), "left_anti"
        )
        lineage_table.write(
            with_date_text(new_records).withColumns(routing_cols | chunk_cols)
        )
    return read_flows(warehouse, table)


def ingest_candle_csv(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Normalize candle CSV files of any layout to one schema, append the new rows, and return the table."""
    table = warehouse.table(
        "landed_csv_candles", f"file_id bigint, line_no int, {BAR_SCHEMA}"
    )
    with stage_and_validate(
        landed.parse_candle_csv(files),
        warehouse,
        "candle_csv",
        landed.extract_candle_csv_records,
    ) as records:
        lines = records.withColumnRenamed("position", "line_no")
        table.write(lines.join(table.read(), ["file_id", "line_no"], "left_anti"))
    return table.read()


def ingest_markets(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the market catalogue from each exchange's latest valid listing, and return it."""
    table = warehouse.table(
        "market_catalogue",
        "exchange string, symbol string, file_id bigint, landed_at timestamp",
    )
    with stage_and_validate(
        landed.parse_markets(files), warehouse, "markets"
    ) as listings:
        latest_listings = _latest(
            listings, ["exchange"], ["landed_at", "file_id"], ["symbols"]
        )
        table.write(latest_listings.withColumn("symbol", explode("symbols")), "replace")
    return table.read()


def ingest_trades(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the deduplicated trades table, keeping each trade's record from the latest page."""
    table = warehouse.table(
        "landed_trades",
        "exchange string, symbol string, id string, traded_at timestamp, price double, amount double, side string,"
        " copies bigint",
    )
    with stage_and_validate(
        landed.parse_trades(files), warehouse, "trades", landed.extract_trade_records
    ) as records:
        table.write(
            _latest(
                records,
                [*MARKET_KEY, "id"],
                ARRIVAL_ORDER,
                ["traded_at", "price", "amount", "side"],
            ),
            "replace",
        )
    return table.read()


def ingest_candles(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the deduplicated candles table, keeping the latest response for each market and hour."""
    table = warehouse.table(
        "landed_candles",
        f"exchange string, symbol string, {BAR_SCHEMA}, file_id bigint",
    )
    with stage_and_validate(
        landed.parse_candles(files), warehouse, "ohlcv", landed.extract_candle_records
    ) as records:
        table.write(
            _latest(records, [*MARKET_KEY, "date"], ARRIVAL_ORDER, OHLCV), "replace"
        )
    return table.read()


@contextmanager
def stage_and_validate(
    parsed: DataFrame,
    warehouse: Warehouse,
    kind: str,
    unpack: Callable[[DataFrame], DataFrame] | None = None,
) -> Iterator[DataFrame]:
    """Stage parsed files, quarantine invalid data, and yield the valid files, or with ``unpack`` their valid records."""

    def quarantine(df: DataFrame, table: Table) -> None:
        quarantine_cols = {
            "reason": col("problem"),
            "kind": lit(kind),
            "landed_month": trunc("landed_at", "month"),
        }
        batch_keys = files.frame.select(lit(kind).alias("kind"), "file_id")
        table.replace_rows(
            batch_keys, df.dropna(subset="problem").withColumns(quarantine_cols)
        )

    with Staged(parsed, unusable=count("problem")) as files:
        log.info(
            "%s: %d of %d files quarantined",
            kind,
            files.metrics["unusable"],
            files.rows,
        )
        df = files.frame
        quarantine(df, quarantined_files_table(warehouse))
        if unpack:
            df = unpack(landed.filter_valid(df))
            quarantine(
                df.withColumn("record", to_json("record")),
                quarantined_records_table(warehouse),
            )
        yield landed.filter_valid(df)


def _latest(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest row per key, with the key's row count as ``copies``. ``order_cols`` must have no ties."""
    latest = F.max(struct(*order_cols, *value_cols)).alias("latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest, count("*").alias("copies"))
        .select(*key_cols, "latest.*", "copies")
    )
