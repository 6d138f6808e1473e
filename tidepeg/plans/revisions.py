"""Incremental loads for revised rates, refetched candles and late-arriving transfers.

Each load is idempotent and touches only the partitions affected by its batch.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    date_format,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    regexp_replace,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

from tidepeg.functions.numbers import total
from tidepeg.functions.text import sanitize_folder_name
from tidepeg.functions.times import timestamp_literal
from tidepeg.operators.bars import MARKET_KEY, with_candle_date, latest_fetch_aggs
from tidepeg.operators.joins import lookup_join
from tidepeg.operators.series import get_invalid_date_rows, parse_observations
from tidepeg.operators.transfers import (
    TRANSFER_KEY,
    deduplicate_transfers,
    filter_by_token,
    transfer_day,
)
from tidepeg.scratch import Staged
from tidepeg.sinks.audit import AuditEntry, audit_load
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse

# Rates are partitioned by month to limit what a daily batch rewrites, and by series hash so a single revision
# rewrites even less. Rarely revised history before _MONTHLY_FROM uses yearly partitions to keep their count low.
RATE_PARTITIONS = ("year", "month", "shard")
_MONTHLY_FROM = 2020
_SERIES_SHARDS = 8

# Maximum number of daily candle partitions that one batch can create per exchange and month.
_MAX_DAY_PARTITIONS_PER_BATCH = 3


def with_rate_partitions(rates: DataFrame) -> DataFrame:
    """Add the partition columns derived from ``series_id`` and ``date``."""
    month = when(year("date") >= _MONTHLY_FROM, F.month("date")).otherwise(0)
    shard = pmod(F.hash("series_id"), lit(_SERIES_SHARDS))
    return rates.withColumns({"year": year("date"), "month": month, "shard": shard})


def revised_rates_table(warehouse: Warehouse) -> Table:
    """Return the table of the latest fetched value per series and date."""
    return warehouse.table(
        "revised_rates",
        "series_id string, date date, value double, first_fetched_at timestamp, last_fetched_at timestamp, year int,"
        " month int, shard int",
        RATE_PARTITIONS,
    )


def upsert_rates(observations: DataFrame, warehouse: Warehouse) -> AuditEntry:
    """Upsert a batch of raw observations into the revised rates, audit the load and report rows with invalid dates.

    The latest fetch is kept even if its value is null, with ties broken by greatest value. Batches can therefore
    arrive out of order or be replayed.
    """

    def keep_latest(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*RATE_PARTITIONS, "series_id", "date")
            .agg(
                F.min("first_fetched_at").alias("first_fetched_at"),
                F.max(struct("last_fetched_at", "value")).alias("last"),
            )
            .select(*RATE_PARTITIONS, "series_id", "date", "first_fetched_at", "last.*")
        )

    table = revised_rates_table(warehouse)
    batch = with_rate_partitions(parse_observations(observations)).withColumns(
        {"first_fetched_at": col("fetched_at"), "last_fetched_at": col("fetched_at")}
    )
    with audit_load(warehouse, table.name) as entry:
        warehouse.report(f"bad_dates/{table.name}", get_invalid_date_rows(observations))
        entry.start_date, entry.end_date, row_count = batch.agg(
            F.min("date"), F.max("date"), count("*")
        ).first()
        table.merge(batch, keep_latest)
        entry.row_count = row_count
    return entry


def candle_table(warehouse: Warehouse) -> Table:
    """Return the table of each candle's latest fetch, partitioned by exchange and ``day``.

    Small batches use daily partitions (``yyyy-MM-dd``), so a refetch rewrites little unrelated data.
    Bulk loads use monthly partitions (``yyyy-MM``), as per-partition overhead far outweighs a day of candles.
    """
    return warehouse.table(
        "candles",
        "exchange string, symbol string, date timestamp, open double, high double, low double, close double,"
        " volume double, fetched_at timestamp, replaced boolean, exchange_folder string, day string",
        ("exchange_folder", "day"),
    )


def upsert_candles(candles: DataFrame, warehouse: Warehouse) -> None:
    """Upsert fetched candles into the candle table. A candle is flagged ``replaced`` after two distinct fetches."""
    table = candle_table(warehouse)

    def keep_latest(df: DataFrame) -> DataFrame:
        is_replaced = bool_or("replaced") | (F.min("fetched_at") < F.max("fetched_at"))
        return df.groupBy(*table.partition_by, *MARKET_KEY, "date").agg(
            *latest_fetch_aggs(), is_replaced.alias("replaced")
        )

    day = date_format("date", "yyyy-MM-dd")
    batch = with_candle_date(candles).withColumns(
        {
            "replaced": lit(False),
            "exchange_folder": sanitize_folder_name(col("exchange")),
            "day": day,
        }
    )
    table.recover()
    with Staged(batch.select(*table.partition_by).distinct()) as days, Staged(
        _assign_day_partitions(days.frame, table)
    ) as partition_lookup:
        assigned = lookup_join(batch, partition_lookup.frame, table.partition_by)
        table.merge(assigned.withColumn("day", col("folder")), keep_latest)


def _assign_day_partitions(days: DataFrame, table: Table) -> DataFrame:
    """Assign each exchange and day to a daily or monthly partition, returned as ``folder``.

    Assignments are stable: existing daily partitions are reused, and none are added once the monthly one exists.
    """
    days = days.withColumn("month", regexp_replace("day", r"-\d+$", ""))
    candidates = days.select(
        "exchange_folder", explode(array("day", "month")).alias("day")
    )
    existing_partitions = (
        table.partitions_of(candidates).select(*table.partition_by).distinct()
    )
    for period in ("day", "month"):
        partition_flags = existing_partitions.toDF(
            "exchange_folder", period
        ).withColumn(f"{period}_stored", lit(True))
        days = lookup_join(days, partition_flags, ["exchange_folder", period])
    is_bulk_load = (
        count("*").over(Window.partitionBy("exchange_folder", "month"))
        > _MAX_DAY_PARTITIONS_PER_BATCH
    )
    use_monthly = isnull("day_stored") & (isnotnull("month_stored") | is_bulk_load)
    return days.select(
        *table.partition_by,
        when(use_monthly, col("month")).otherwise(col("day")).alias("folder"),
    )


def daily_transfers_table(warehouse: Warehouse) -> Table:
    """Return the USDT transfers table, partitioned by day and run so that earlier runs are never rewritten."""
    return warehouse.table(
        "daily_transfers",
        "tx_hash string, event_index bigint, block_timestamp timestamp, from_address string, to_address string,"
        " amount double, inserted_at timestamp, day date, run_no int",
        ("day", "run_no"),
    )


def arrival_watermarks_table(warehouse: Warehouse) -> Table:
    """Return the arrival watermark table, with one row per completed ``load_arrivals`` run, including empty runs."""
    return warehouse.table("daily_transfers_marks", "run_no int, reached timestamp")


def arrival_days_table(warehouse: Warehouse) -> Table:
    """Return the table of row counts added per day by each ``load_arrivals`` run, with the resulting daily totals."""
    schema = "run_no int, day date, added_rows bigint, stored_rows bigint, stored_amount double, reopened boolean"
    return warehouse.table("daily_transfers_log", schema, ("run_no",))


def load_arrivals(
    transfers: DataFrame, warehouse: Warehouse, until: datetime | None = None
) -> int:
    """Load the USDT transfers that arrived since the last run and before ``until``; return the number of new rows.

    The watermark is committed last. A run that fails before then reuses its number on retry, and so overwrites its
    own partitions. Rows exactly at the watermark are deduplicated against the table, as more may have arrived since.
    """
    table = daily_transfers_table(warehouse)
    watermarks = arrival_watermarks_table(warehouse)
    finished_runs, watermark_micros = (
        watermarks.read().agg(count("*"), unix_micros(F.max("reached"))).first()
    )
    run_no = finished_runs + 1
    arrival_time = col("inserted_at")
    usdt_transfers = (
        filter_by_token(transfers)
        if until is None
        else filter_by_token(transfers).filter(arrival_time < timestamp_literal(until))
    )
    new_transfers = deduplicate_transfers(
        usdt_transfers,
        "block_timestamp",
        "from_address",
        "to_address",
        "amount",
        arrival_time,
        transfer_day(),
    )
    if watermark_micros is not None:
        watermark = timestamp_micros(lit(watermark_micros))
        at_watermark = table.read().filter(
            (col("run_no") < run_no) & (arrival_time == watermark)
        )
        new_transfers = new_transfers.filter(arrival_time >= watermark).join(
            at_watermark, list(TRANSFER_KEY), "left_anti"
        )
    batch_metrics = Observation()
    new_transfers = new_transfers.observe(
        batch_metrics,
        collect_set("day").alias("days"),
        unix_micros(F.max(arrival_time)).alias("reached"),
    )
    inserted_count = table.write(
        new_transfers.withColumn("run_no", lit(run_no)), "replace_partitions"
    )
    if inserted_count:
        affected_day_rows = table.read().filter(
            col("day").isin(batch_metrics.get["days"])
        )
        arrival_days_table(warehouse).write(
            _compute_daily_totals(affected_day_rows, run_no),
            "replace_partitions",
            clustered=True,
        )
        watermark_micros = batch_metrics.get["reached"]
    watermark_cols = {
        "run_no": lit(run_no),
        "reached": timestamp_micros(lit(watermark_micros)),
    }
    watermarks.write(warehouse.spark.range(1).withColumns(watermark_cols))
    return inserted_count


def _compute_daily_totals(transfers: DataFrame, run_no: int) -> DataFrame:
    return transfers.groupBy("day").agg(
        count_if(col("run_no") == run_no).alias("added_rows"),
        count("*").alias("stored_rows"),
        total("amount").alias("stored_amount"),
        (F.min("run_no") < run_no).alias("reopened"),
        lit(run_no).alias("run_no"),
    )
