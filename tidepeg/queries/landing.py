"""Queries that ingest API responses and extracts from the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from tidepeg import Inputs, Warehouse
from tidepeg.analytics.markets import build_listing_history
from tidepeg.operators.bars import OHLCV
from tidepeg.operators.series import CORE_SERIES, FIRST_DAY
from tidepeg.operators.spreads import get_referenced_series
from tidepeg.plans import landing
from tidepeg.plans.rate_refresh import refresh_rates, seed_rate_history
from tidepeg.queries.fragments import (
    DATED_OBSERVATIONS_CTE,
    date_sql,
    number_sql,
    tag_label_sql,
)
from tidepeg.queries.rate_loads import AS_OF
from tidepeg.sources.landed import filter_valid, parse_markets


def _files_cte(kind: str) -> str:
    return f"""files AS (
    SELECT file_id, landed_at, if(json_valid(body), body, NULL)::JSON AS doc,
           doc ->> 'exchange' AS exchange, doc ->> 'symbol' AS symbol
    FROM landed_files WHERE kind = '{kind}')"""


def _records_cte(kind: str, array_field: str) -> str:
    return f"""{_files_cte(kind)},
records AS (
    SELECT * EXCLUDE (items), unnest(items) AS record, generate_subscripts(items, 1)::INT AS position
    FROM (SELECT * EXCLUDE (doc), doc ->> 'series_id' AS series_id, doc ->> 'tag' AS tag, doc -> '$.{array_field}[*]' AS items
          FROM files))"""


def _parse_timestamp_sql(expr: str, separators: str, fraction_pattern: str) -> str:
    pattern = rf"\d{{4}}-\d\d-\d\d[{separators}]([01]\d|2[0-3]):\d\d:\d\d{fraction_pattern}(Z|[+-]\d\d(:?\d\d)?)?"
    with_timezone = rf"{expr} || if(regexp_matches({expr}[20:], '[Z+-]'), '', 'Z')"
    utc_timestamp = (
        f"make_timestamp(epoch_us(try_cast({with_timezone} AS TIMESTAMPTZ)))"
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {utc_timestamp} END"


_SNAPSHOTS_CTE = f"""{_files_cte("markets")},
snapshots AS (
    SELECT exchange, file_id, landed_at, list_distinct(json_keys(doc, '$.markets')) AS symbols,
           row_number() OVER (PARTITION BY exchange ORDER BY landed_at, file_id) AS number
    FROM files WHERE exchange IS NOT NULL AND json_type(doc, '$.markets') = 'OBJECT')"""


def landed_observations_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed observations from all valid rate API responses."""
    return landing.ingest_observations(
        Inputs(spark, data_dir)["landed_files"], Warehouse.fresh(spark), end=AS_OF
    )


LANDED_OBSERVATIONS_INGEST_SQL = f"""
WITH {_records_cte("observations", "observations")},
raw AS (SELECT *, record ->> 'date' AS raw_date, record ->> 'value' AS raw_value FROM records)
SELECT file_id, position, series_id, {date_sql("raw_date")} AS date, {number_sql("raw_value")} AS value
FROM raw
WHERE series_id IS NOT NULL AND date BETWEEN '{FIRST_DAY}' AND '{AS_OF}'
  AND file_id IN (SELECT file_id FROM raw WHERE raw_value IS NOT NULL)"""


def landed_rates_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed observations for all configured series and return the rate history with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    seed_rate_history(inputs["rate_observations"], warehouse)
    configured_series = get_referenced_series(inputs["spread_pairs"], CORE_SERIES)
    return refresh_rates(
        inputs["landed_files"], warehouse, configured_series, end=AS_OF
    )


LANDED_RATES_REFRESH_SQL = f"""
WITH {DATED_OBSERVATIONS_CTE}, {_records_cte("observations", "observations")},
before AS (
    SELECT series_id, date, first(value ORDER BY fetched_at DESC, value DESC) AS old_value
    FROM dated WHERE value IS NOT NULL GROUP BY ALL),
landed AS (
    SELECT series_id, date, last(number ORDER BY landed_at, file_id, position) AS new_value
    FROM (SELECT *, {date_sql("(record ->> 'date')")} AS date, {number_sql("(record ->> 'value')")} AS number
          FROM records)
    WHERE number IS NOT NULL AND date BETWEEN '{FIRST_DAY}' AND '{AS_OF}'
      AND (series_id IN {CORE_SERIES} OR series_id IN (SELECT unnest([long_id, short_id]) FROM spread_pairs))
    GROUP BY ALL)
SELECT series_id, date, coalesce(new_value, old_value) AS value, old_value,
       CASE WHEN new_value IS NULL THEN 'kept' WHEN old_value IS NULL THEN 'inserted'
            WHEN new_value = old_value THEN 'confirmed' ELSE 'revised' END AS action
FROM before FULL JOIN landed USING (series_id, date)"""


def landed_markets_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each exchange's current market catalogue from its latest valid snapshot."""
    return landing.ingest_markets(
        Inputs(spark, data_dir)["landed_files"], Warehouse.fresh(spark)
    )


LANDED_MARKETS_INGEST_SQL = f"""
WITH {_SNAPSHOTS_CTE}
SELECT exchange, unnest(symbols) AS symbol, file_id, landed_at
FROM (FROM snapshots QUALIFY number = max(number) OVER (PARTITION BY exchange))"""


def market_listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing intervals for each exchange and symbol."""
    return build_listing_history(
        filter_valid(parse_markets(Inputs(spark, data_dir)["landed_files"]))
    )


MARKET_LISTING_HISTORY_SQL = f"""
WITH {_SNAPSHOTS_CTE},
listed AS (
    SELECT *, number - row_number() OVER (PARTITION BY exchange, symbol ORDER BY number) AS run
    FROM (SELECT *, unnest(symbols) AS symbol FROM snapshots)),
runs AS (
    SELECT exchange, symbol, arg_min(file_id, number) AS first_file_id, min(landed_at) AS listed_at,
           count(*) AS length, max(number) + 1 AS number
    FROM listed GROUP BY exchange, symbol, run)
SELECT exchange, symbol, first_file_id, listed_at, landed_at AS delisted_at, length AS snapshots
FROM runs LEFT JOIN snapshots USING (exchange, number)"""


def landed_trades_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate trades from overlapping pages, counting the occurrences of each trade."""
    return landing.ingest_trades(
        Inputs(spark, data_dir)["landed_files"], Warehouse.fresh(spark)
    )


LANDED_TRADES_INGEST_SQL = f"""
WITH {_records_cte("trades", "trades")}
SELECT exchange, symbol, record ->> 'id' AS id, epoch_ms((record ->> 'timestamp')::BIGINT) AS traded_at,
       (record ->> 'price')::DOUBLE AS price, (record ->> 'amount')::DOUBLE AS amount, record ->> 'side' AS side,
       count(*) OVER (PARTITION BY exchange, symbol, id) AS copies
FROM records WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND id IS NOT NULL AND traded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, id ORDER BY (landed_at, file_id, position) DESC) = 1"""


def landed_candles_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse hourly OHLCV arrays into named columns, keeping the latest version of each candle."""
    return landing.ingest_candles(
        Inputs(spark, data_dir)["landed_files"], Warehouse.fresh(spark)
    )


LANDED_CANDLES_INGEST_SQL = f"""
WITH {_records_cte("ohlcv", "ohlcv")}
SELECT exchange, symbol, epoch_ms(c[1]::BIGINT) AS date, c[2] AS open, c[3] AS high, c[4] AS low, c[5] AS close,
       c[6] AS volume, file_id
FROM (SELECT *, record::DOUBLE[] AS c FROM records)
WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange, symbol, date ORDER BY (landed_at, file_id, position) DESC) = 1"""


def landed_flows_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all loosely typed extracts to the flow schema, append them and return the flow table."""
    return landing.ingest_flows(
        Inputs(spark, data_dir)["landed_files"], Warehouse.fresh(spark)
    )


LANDED_FLOWS_CONFORM_SQL = f"""
WITH {_records_cte("flows", "records")}
SELECT {_parse_timestamp_sql("raw_date", " T", "([.][0-9]+)?")} AS date, strftime(date, '%Y-%m-%d %H:%M:%S') AS date_utc,
       record ->> 'tx_hash' AS tx_hash, record ->> 'from_address' AS from_address,
       record ->> 'from_entity' AS from_entity, record ->> 'to_address' AS to_address,
       record ->> 'to_entity' AS to_entity, {number_sql("raw_amount")} AS usdt_amount, {tag_label_sql("tag")} AS label
FROM (SELECT *, record ->> 'date' AS raw_date, record ->> 'usdt_amount' AS raw_amount FROM records)"""


def candle_csv_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform candle CSV files with different layouts to a common schema."""
    return landing.ingest_candle_csv(
        Inputs(spark, data_dir)["landed_files"], Warehouse.fresh(spark)
    )


_CSV_OHLCV_COLUMNS_SQL = ", ".join(
    number_sql(f"cells[list_position(header, '{name}')]") + f" AS {name}"
    for name in OHLCV
)

CANDLE_CSV_CONFORM_SQL = f"""
WITH files AS (
    SELECT file_id, string_split(body, chr(10)) AS texts, string_split(texts[1], ',') AS header,
           [name FOR name IN ['date', 'timestamp', 'datetime'] IF list_contains(header, name)][1] AS time_column
    FROM landed_files WHERE kind = 'candle_csv'),
lines AS (SELECT *, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no FROM files),
split AS (SELECT *, string_split(line, ',') AS cells, cells[list_position(header, time_column)] AS cell FROM lines)
SELECT file_id, line_no,
       CASE WHEN time_column <> 'timestamp' THEN {_parse_timestamp_sql("cell", " ", "")}
            WHEN regexp_full_match(cell, '[+-]?[0-9]{{1,14}}') THEN epoch_ms(cell::BIGINT) END AS date,
       {_CSV_OHLCV_COLUMNS_SQL}
FROM split WHERE time_column IS NOT NULL AND line_no > 1 AND line <> '' AND len(cells) = len(header)"""
