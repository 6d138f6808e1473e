"""Exchange data loads: pair listings, requested market histories and candle validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, lit, trunc, when

from tidepeg.functions.assets import FIAT_CURRENCIES, STABLECOINS
from tidepeg.functions.text import sanitize_folder_name
from tidepeg.operators.bars import (
    MARKET_KEY,
    candle_validation_error,
    build_gap_filled_bars,
    get_latest_candles,
    build_request_bars,
    get_request_candles,
    request_span_agg,
)
from tidepeg.operators.pairs import (
    matches_hints,
    filter_fiat_stable_markets,
    resolve_requests,
    get_search_outcomes,
)
from tidepeg.scratch import Staged, cached
from tidepeg.session import MAX_PARALLELISM_CONFIG, override_config
from tidepeg.sinks.csv_export import export_csv, read_export
from tidepeg.sinks.table import Table
from tidepeg.sinks.warehouse import Warehouse
from tidepeg.sources.inputs import conform_to_schema

BAR_SCHEMA = (
    "date timestamp, open double, high double, low double, close double, volume double"
)
MARKET_EXPORT = "market_bars"
MARKET_TABLE = "market_history"
REPAIRED_TABLE = "repaired_market_history"

_EXPORT_SCHEMA = f"request_id bigint, label string, {BAR_SCHEMA}"
_EXPORT_ORDER = ("request_id", "date")
_VALIDATED_CANDLE_SCHEMA = (
    f"exchange string, symbol string, {BAR_SCHEMA}, fetched_at timestamp"
)


def list_fiat_stable_markets(
    markets: DataFrame,
    warehouse: Warehouse,
    exchanges: Sequence[str] = (),
    hints: Sequence[str | None] = (),
    fiats: Sequence[str] = FIAT_CURRENCIES,
    stablecoins: Sequence[str] = STABLECOINS,
) -> DataFrame:
    """Return the fiat/stablecoin markets on the given exchanges (all by default).

    Exchanges with no matches are reported, including those missing from the catalogue.
    """
    if exchanges:
        markets = markets.filter(col("exchange").isin(*exchanges))
    exchange_col = explode(lit(list(exchanges)).cast("array<string>")).alias("exchange")
    outcomes = get_search_outcomes(
        warehouse.spark.range(1).select(exchange_col),
        markets,
        hints,
        fiats,
        stablecoins,
    )
    warehouse.report(
        "exchanges_without_pairs",
        outcomes.filter("matches = 0").select("exchange", "status"),
    )
    pairs = filter_fiat_stable_markets(markets.distinct(), fiats, stablecoins).filter(
        matches_hints(*hints)
    )
    return pairs.drop("coin_first")


def market_table(warehouse: Warehouse, name: str = MARKET_TABLE) -> Table:
    """Return the table of requested bars and their period totals, partitioned by exchange."""
    return warehouse.table(
        name,
        f"request_id bigint, {BAR_SCHEMA}, vwap double, exchange string, symbol string, adjusted_pair string,"
        " label string, usdt_volume double, fiat_volume double, exchange_folder string",
        ("exchange_folder",),
    )


def stage_resolved_requests(requests: DataFrame, markets: DataFrame) -> Staged:
    """Resolve and stage the requests, recording their overall time range as the ``span`` metric."""
    return Staged(resolve_requests(requests, markets), span=request_span_agg())


def load_market_history(
    requests: DataFrame,
    markets: DataFrame,
    trades: DataFrame,
    candles: DataFrame,
    warehouse: Warehouse,
    *,
    export: bool = True,
    upload: bool = True,
    table: str = MARKET_TABLE,
    export_name: str = MARKET_EXPORT,
) -> DataFrame:
    """Export the hourly bars of all requests and append them to the market table.

    Returns a report of the requests that produced no bars, because their pair is unlisted or their period is empty.
    """
    with stage_resolved_requests(requests, markets) as resolved:
        bars = build_request_bars(
            resolved.frame, trades, candles, resolved.metrics["span"]
        )
        with override_config(warehouse.spark, MAX_PARALLELISM_CONFIG), cached(
            _rebalance_by_folder(bars) if export else bars
        ) as bars:
            if export:
                _export_bars(bars, warehouse.export_folder(export_name))
            if upload:
                market_table(warehouse, table).write(
                    bars.withColumn(
                        "exchange_folder", sanitize_folder_name(col("exchange"))
                    )
                )
            return warehouse.report(
                "unserved_market_requests",
                _find_requests_without_bars(resolved.frame, bars),
            )


def _find_requests_without_bars(requests: DataFrame, bars: DataFrame) -> DataFrame:
    reason = (
        when(col("symbol").isNull(), "unlisted_pair")
        .otherwise("empty_period")
        .alias("reason")
    )
    without_bars = requests.join(
        bars.select("request_id").distinct(), "request_id", "left_anti"
    )
    return without_bars.select("request_id", "exchange", "symbol", reason)


def export_market_candles(
    requests: DataFrame, markets: DataFrame, candles: DataFrame, warehouse: Warehouse
) -> None:
    """Export the exchange-provided candles for all requests, whether or not trades were captured."""
    with stage_resolved_requests(requests, markets) as resolved, override_config(
        warehouse.spark, MAX_PARALLELISM_CONFIG
    ):
        requested_candles = get_request_candles(
            resolved.frame, candles, resolved.metrics["span"]
        )
        _export_bars(
            _rebalance_by_folder(requested_candles),
            warehouse.export_folder(MARKET_EXPORT),
        )


def read_market_export(warehouse: Warehouse, name: str = MARKET_EXPORT) -> DataFrame:
    """Read all exported bars. Rows include the request ID and original label, since folder names are sanitized."""
    return read_export(
        warehouse.spark, warehouse.export_folder(name), _EXPORT_SCHEMA
    ).drop("tag")


def _rebalance_by_folder(bars: DataFrame) -> DataFrame:
    """Rebalance bars by output folder to avoid small files. Spark splits skewed partitions across tasks by size."""
    return bars.withColumn("tag", sanitize_folder_name(col("label"))).hint(
        "rebalance", "tag"
    )


def _export_bars(bars: DataFrame, folder: str) -> None:
    export_df = conform_to_schema(bars, f"{_EXPORT_SCHEMA}, tag string")
    export_csv(export_df, folder, ["tag"], _EXPORT_ORDER, "append")


def repaired_history_table(warehouse: Warehouse, name: str = REPAIRED_TABLE) -> Table:
    """Return the table of gap-filled hourly bars, partitioned by exchange and month."""
    schema = f"exchange string, symbol string, {BAR_SCHEMA}, source string, exchange_folder string, month date"
    return warehouse.table(name, schema, ("exchange_folder", "month"))


def repair_market_history(
    candles: DataFrame,
    trades: DataFrame,
    warehouse: Warehouse,
    table: str = REPAIRED_TABLE,
) -> DataFrame:
    """Upsert gap-filled hourly bars for every market, and return the table."""
    target = repaired_history_table(warehouse, table)
    partition_cols = {
        "exchange_folder": sanitize_folder_name(col("exchange")),
        "month": trunc("date", "month"),
    }
    with Staged(
        build_gap_filled_bars(candles, trades).withColumns(partition_cols)
    ) as bars:
        target.replace_rows(bars.frame.select(*MARKET_KEY, "date"), bars.frame)
    return target.read().drop(*partition_cols)


def valid_candles_table(warehouse: Warehouse) -> Table:
    """Return the table of candles that passed validation."""
    return warehouse.table(
        "sound_candles", f"{_VALIDATED_CANDLE_SCHEMA}, month date", ("month",)
    )


def invalid_candles_table(warehouse: Warehouse) -> Table:
    """Return the table of candles that failed validation, with their values and rejection reasons."""
    return warehouse.table(
        "quarantine/candles",
        f"{_VALIDATED_CANDLE_SCHEMA}, reason string, month date",
        ("month",),
    )


def validate_candles(candles: DataFrame, warehouse: Warehouse) -> tuple[int, int]:
    """Route the latest fetch of each candle to the valid or invalid table, and return the (valid, invalid) counts.

    Any earlier result for the same hour is deleted, so every candle is in exactly one of the two tables.
    """
    validated = get_latest_candles(candles).withColumns(
        {"reason": candle_validation_error(), "month": trunc("date", "month")}
    )
    with Staged(validated, defective=count("reason")) as staged:
        candle_keys = staged.frame.select("month", *MARKET_KEY, "date")
        is_valid = col("reason").isNull()
        valid_candles_table(warehouse).replace_rows(
            candle_keys, staged.frame.filter(is_valid)
        )
        invalid_candles_table(warehouse).replace_rows(
            candle_keys, staged.frame.filter(~is_valid)
        )
    return staged.rows - staged.metrics["defective"], staged.metrics["defective"]
