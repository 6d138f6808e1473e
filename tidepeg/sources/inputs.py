"""Schemas and readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tidepeg.session import configure

# Stored timestamps are timezone-naive and represent UTC. Declaring them as ``timestamp`` reads them as instants
# without a cast, which keeps time filters eligible for predicate pushdown.
SCHEMAS = {
    "token_transfers": (
        "tx_hash string, event_index bigint, block_timestamp timestamp, from_address string, to_address string,"
        " symbol string, amount double, inserted_at timestamp"
    ),
    "opening_balances": "address string, symbol string, balance double",
    "chain_transactions": (
        "tx_hash string, block_timestamp timestamp, from_address string, to_address string, value double"
    ),
    "address_labels": "address string, label string, address_name string, label_type string",
    "wallet_registry": "address string, entity string, label string",
    "flow_requests": (
        "request_id bigint, start_text string, end_text string, tag string, table_id string, daily string,"
        " upload string"
    ),
    "rate_observations": "series_id string, date string, value string, fetched_at timestamp",
    "spread_pairs": "pair_id bigint, long_id string, short_id string",
    "exchange_markets": "exchange string, symbol string",
    "market_trades": (
        "exchange string, symbol string, id string, timestamp bigint, price double, amount double, side string"
    ),
    "market_candles": (
        "exchange string, symbol string, timestamp bigint, open double, high double, low double, close double,"
        " volume double, fetched_at timestamp"
    ),
    "pair_requests": (
        "request_id bigint, exchange string, base string, quote string, start_ts timestamp, end_ts timestamp,"
        " tag string"
    ),
    "landed_files": "file_id bigint, kind string, landed_at timestamp, body string",
}


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema string. Types containing commas are not supported."""
    return tuple(column.split()[0] for column in schema.split(","))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Raises if a column is missing."""
    return df.select(
        *[
            col(f"`{field.name}`").cast(field.dataType)
            for field in StructType.fromDDL(schema)
        ]
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables by name, e.g. ``inputs["token_transfers"]``.

    ``location`` is a directory of ``<table>.<format>`` files or directories. With the ``catalog`` format it is a
    database in the session catalog instead, which allows reading a remote warehouse through its connector.
    """

    spark: SparkSession
    location: str
    format: str = "parquet"

    def __post_init__(self) -> None:
        configure(self.spark)

    def __getitem__(self, table: str) -> DataFrame:
        if self.format == "catalog":
            return conform_to_schema(
                self.spark.table(f"{self.location}.{table}"), SCHEMAS[table]
            )
        path = f"{self.location}/{table}.{self.format}"
        return self.spark.read.load(path, self.format, SCHEMAS[table], header=True)
