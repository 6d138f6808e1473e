"""Readers for raw API responses and extracts in the landing zone.

Reading has two steps, so that each body is parsed once regardless of how many outputs use it. A ``parse_*``
function returns one row per file, with a rejection reason in ``problem`` (null if the file is valid). The matching
``extract_*_records`` function explodes the files that pass ``filter_valid`` into one row per record, each with its
own ``problem`` and its ``position`` in the file.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    from_json,
    get,
    inline_outer,
    lit,
    map_keys,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from tidepeg.functions.parsing import (
    parse_double,
    parse_iso_date,
    parse_iso_timestamp,
    parse_second_timestamp,
    parse_bigint,
)
from tidepeg.functions.text import normalize_tag
from tidepeg.functions.times import from_epoch_millis
from tidepeg.operators.bars import MARKET_KEY, OHLCV

FILE_METADATA_COLUMNS = ("file_id", "landed_at")

# Accepted names for the time column of a candle CSV, in order of preference.
TIME_COLUMNS = ("date", "timestamp", "datetime")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def read_landing_folder(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read raw files under ``<landing_dir>/<kind>/`` into the ``landed_files`` schema, keyed by a hash of the path."""
    return spark.read.load(f"{landing_dir}/*", "binaryFile").select(
        xxhash64("path").alias("file_id"),
        element_at(split("path", "/"), -2).alias("kind"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


@dataclass(frozen=True)
class _JsonResponseSpec:
    """The schema, required fields and optional content validation for one response type."""

    schema: str
    required: tuple[str, ...]
    check: Callable[[Column], Column] = lambda _: lit(None)

    def parsed(self) -> Column:
        """Parse the body once into a single-element array holding a struct of ``content`` and ``problem``."""
        # from_json ignores anything after the first value, so wrap the body in an envelope. The array has one
        # element and the closing field is parsed only if the body is exactly one complete JSON value.
        envelope = concat(lit('{"contents":['), "body", lit('],"closed":true}'))
        schema = (
            f"contents array<struct<{self.schema}>>, closed boolean, corrupt string"
        )
        return transform(
            array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)), self._checked
        )

    def _checked(self, envelope: Column) -> Column:
        content = get(envelope["contents"], 0)
        is_malformed = (
            envelope["closed"].isNull()
            | envelope["corrupt"].isNotNull()
            | (size(envelope["contents"]) != 1)
        )
        rejection_reason = when(_is_null_or_empty("body"), "empty_body").when(
            is_malformed, "malformed_json"
        )
        for field in self.required:
            rejection_reason = rejection_reason.when(
                content[field].isNull(), f"missing_{field}"
            )
        return struct(
            content.alias("content"),
            rejection_reason.otherwise(self.check(content)).alias("problem"),
        )


def _check_observation_values(response: Column) -> Column:
    return when(
        ~exists(response["observations"], lambda record: record["value"].isNotNull()),
        "no_values",
    )


_JSON_RESPONSE_SPECS = {
    "observations": _JsonResponseSpec(
        "series_id string, observations array<struct<date string, value string>>",
        ("series_id", "observations"),
        _check_observation_values,
    ),
    "markets": _JsonResponseSpec(
        "exchange string, markets map<string, string>", ("exchange", "markets")
    ),
    "trades": _JsonResponseSpec(
        "exchange string, symbol string,"
        " trades array<struct<id string, timestamp bigint, price double, amount double, side string>>",
        (*MARKET_KEY, "trades"),
    ),
    "ohlcv": _JsonResponseSpec(
        "exchange string, symbol string, ohlcv array<array<double>>",
        (*MARKET_KEY, "ohlcv"),
    ),
    # Read the amount as a string because it can arrive as either a number or a string.
    "flows": _JsonResponseSpec(
        "tag string, records array<struct<date string, tx_hash string, from_address string, from_entity string,"
        " to_address string, to_entity string, usdt_amount string>>",
        ("records",),
    ),
}


def _parse_json(files_df: DataFrame, kind: str) -> DataFrame:
    # The generator blocks predicate pushdown, which would otherwise reparse the body for downstream filters.
    parsed = files_df.filter(col("kind") == kind).select(
        *FILE_METADATA_COLUMNS, inline_outer(_JSON_RESPONSE_SPECS[kind].parsed())
    )
    return parsed.select(*FILE_METADATA_COLUMNS, "content.*", "problem")


def get_file_rejection_reason() -> Column:
    """Return the rejection reason for a landed file of any kind, or null if the file is valid."""
    rejection_reason = when(
        col("kind") == "candle_csv",
        _get_candle_csv_rejection_reason(_parse_csv_header()),
    )
    for kind, spec in _JSON_RESPONSE_SPECS.items():
        rejection_reason = rejection_reason.when(
            col("kind") == kind, spec.parsed()[0]["problem"]
        )
    return rejection_reason.otherwise("unknown_kind")


def _is_null_or_empty(column_name: str) -> Column:
    return col(column_name).isNull() | (col(column_name) == "")


def _explode_records(parsed: DataFrame, array_col: str) -> DataFrame:
    records_df = parsed.select("*", posexplode(array_col).alias("position", "record"))
    return records_df.withColumn("position", col("position") + 1)


def filter_valid(df: DataFrame) -> DataFrame:
    """Keep the files or records whose ``problem`` is null, and drop that column."""
    return df.filter(col("problem").isNull()).drop("problem")


def parse_observations(files_df: DataFrame) -> DataFrame:
    """Parse rate API responses. A response without any non-null value is flagged as ``no_values``."""
    return _parse_json(files_df, "observations")


def extract_observation_records(parsed: DataFrame) -> DataFrame:
    """Extract typed observations. Invalid values become null; invalid dates are flagged as ``bad_date``."""
    date = parse_iso_date(col("record.date"))
    return _explode_records(parsed, "observations").select(
        *FILE_METADATA_COLUMNS,
        "position",
        "record",
        "series_id",
        date.alias("date"),
        parse_double(col("record.value")).alias("value"),
        when(date.isNull(), "bad_date").alias("problem"),
    )


def parse_markets(files_df: DataFrame) -> DataFrame:
    """Parse market listings, returning each listing's distinct keys as ``symbols``."""
    parsed = _parse_json(files_df, "markets")
    return parsed.withColumn("symbols", array_distinct(map_keys("markets"))).drop(
        "markets"
    )


def parse_trades(files_df: DataFrame) -> DataFrame:
    """Parse paginated market trade responses."""
    return _parse_json(files_df, "trades")


def extract_trade_records(parsed: DataFrame) -> DataFrame:
    """Extract typed trades without deduplicating across pages. Trades missing an ID or timestamp are flagged."""
    traded_at = from_epoch_millis(col("record.timestamp"))
    return _explode_records(parsed, "trades").select(
        *FILE_METADATA_COLUMNS,
        "position",
        "record",
        *MARKET_KEY,
        "record.id",
        traded_at.alias("traded_at"),
        "record.price",
        "record.amount",
        "record.side",
        when(col("record.id").isNull(), "missing_id")
        .when(traded_at.isNull(), "missing_time")
        .alias("problem"),
    )


def parse_candles(files_df: DataFrame) -> DataFrame:
    """Parse OHLCV responses, in which each candle is a positional array."""
    return _parse_json(files_df, "ohlcv")


def extract_candle_records(parsed: DataFrame) -> DataFrame:
    """Extract named columns from ``[time, open, high, low, close, volume]`` arrays. Missing elements become null."""
    date = from_epoch_millis(get("record", 0))
    return _explode_records(parsed, "ohlcv").select(
        *FILE_METADATA_COLUMNS,
        "position",
        "record",
        *MARKET_KEY,
        date.alias("date"),
        *[
            get("record", index).alias(name)
            for index, name in enumerate(OHLCV, start=1)
        ],
        when(date.isNull(), "missing_time").alias("problem"),
    )


def parse_flows(files_df: DataFrame) -> DataFrame:
    """Parse loosely typed flow extracts."""
    return _parse_json(files_df, "flows")


def extract_flow_records(parsed: DataFrame) -> DataFrame:
    """Extract typed flows with their file's label. Invalid timestamps or amounts become null; no record is rejected."""
    return (
        _explode_records(parsed, "records")
        .select(
            *FILE_METADATA_COLUMNS,
            "position",
            "record.*",
            normalize_tag(col("tag")).alias("label"),
        )
        .withColumns(
            {
                "date": parse_iso_timestamp(col("date")),
                "usdt_amount": parse_double(col("usdt_amount")),
            }
        )
    )


def parse_candle_csv(files_df: DataFrame) -> DataFrame:
    """Split candle CSV files into lines and detect each file's time column from its header."""
    header = col("header")
    return (
        files_df.filter(col("kind") == "candle_csv")
        .withColumn("header", _parse_csv_header())
        .select(
            *FILE_METADATA_COLUMNS,
            header,
            split("body", "\n").alias("lines"),
            _find_time_column(header).alias("time_column"),
            _get_candle_csv_rejection_reason(header).alias("problem"),
        )
    )


def _parse_csv_header() -> Column:
    return split(substring_index("body", "\n", 1), ",")


def _find_time_column(header: Column) -> Column:
    return coalesce(
        *[when(array_contains(header, name), name) for name in TIME_COLUMNS]
    )


def _get_candle_csv_rejection_reason(header: Column) -> Column:
    return when(_is_null_or_empty("body"), "empty_body").when(
        _find_time_column(header).isNull(), "no_time_column"
    )


def extract_candle_csv_records(parsed: DataFrame) -> DataFrame:
    """Extract candles, normalizing each file's time column to a UTC ``date``. ``position`` is the line number."""

    def get_field(name: Column | str) -> Column:
        return get("cells", (array_position("header", name) - 1).cast("int"))

    raw_time = get_field(col("time_column"))
    is_epoch_millis = col("time_column") == "timestamp"
    date = when(is_epoch_millis, from_epoch_millis(parse_bigint(raw_time))).otherwise(
        parse_second_timestamp(raw_time)
    )
    return (
        _explode_records(parsed, "lines")
        .filter((col("position") > 1) & (col("record") != ""))
        .withColumn("cells", split("record", ","))
        .select(
            *FILE_METADATA_COLUMNS,
            "position",
            col("cells").alias("record"),
            date.alias("date"),
            *[parse_double(get_field(name)).alias(name) for name in OHLCV],
            when(size("cells") != size("header"), "wrong_width").alias("problem"),
        )
    )
