"""Parsing of user-entered flow requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tidepeg.functions.parsing import parse_minute_timestamp
from tidepeg.functions.text import (
    is_yes,
    default_if_empty,
    normalize_tag,
    trim_whitespace,
)

DEFAULT_FLOW_TABLE = "usdt_to_binance"


def parse_flow_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse each request's period, label, target table and flags. A request is ``valid`` if both timestamps parse."""
    start = parse_minute_timestamp(col("start_text"))
    end = parse_minute_timestamp(col("end_text"))
    return raw_requests.select(
        "request_id",
        (start.isNotNull() & end.isNotNull()).alias("valid"),
        start.alias("start_ts"),
        end.alias("end_ts"),
        normalize_tag(col("tag")).alias("label"),
        default_if_empty(
            trim_whitespace(col("table_id")), lit(DEFAULT_FLOW_TABLE)
        ).alias("target_table"),
        is_yes(col("daily")).alias("daily"),
        is_yes(col("upload")).alias("upload"),
    )
