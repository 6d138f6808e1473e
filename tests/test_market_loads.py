"""Test the market data loads against hand-computed expected results."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    LARGE_INPUT_CONF,
    parse_ts,
    read_csv_lines,
    list_data_files,
    frame,
    rows,
)
from tidepeg.plans import markets
from tidepeg.plans.revisions import candle_table, upsert_candles
from tidepeg.session import override_config

MIDNIGHT, HOUR = 1_704_067_200_000, 3_600_000
SYMBOLS = [
    "USDT/TRY",
    "EUR/USDT",
    "USDT/EUR",
    "USDC/USD",
    "BTC/USDT",
    "USDC/USDT",
    "EUR/USD",
    "USDT/BRL",
]
MALFORMED_SYMBOLS = ["USDT/USD:USD", "usdt/usd", "USDTUSD", "USDT/USD/X"]


def candle(hour, close, volume, fetched="2024-02-01"):
    return (
        "x",
        "USDT/TRY",
        MIDNIGHT + hour * HOUR,
        close,
        close,
        close,
        close,
        volume,
        parse_ts(fetched),
    )


@pytest.fixture
def listings(spark):
    return frame(
        spark,
        "exchange_markets",
        [("x", symbol) for symbol in SYMBOLS * 2 + MALFORMED_SYMBOLS]
        + [("y", "BTC/ETH")],
    )


@pytest.fixture
def history_inputs(spark, listings):
    requests = [
        (
            1,
            " x ",
            "try",
            "Usdt",
            parse_ts("2024-01-01 00:00"),
            parse_ts("2024-01-01 02:00"),
            " ",
        ),
        (
            2,
            "x",
            "usdt",
            "try",
            parse_ts("2024-01-01 03:10"),
            parse_ts("2024-01-01 04:00"),
            "a/b é",
        ),
        (
            3,
            "x",
            "rub",
            "usdt",
            parse_ts("2024-01-01 00:00"),
            parse_ts("2024-01-01 02:00"),
            None,
        ),
        (
            4,
            "x",
            "eur",
            "usdt",
            parse_ts("2024-01-01 00:00"),
            parse_ts("2024-01-01 02:00"),
            None,
        ),
    ]
    ticks = [("8", 599_999, 1.0), ("9", 600_000, 95.0), ("10", 600_000, 94.0)]
    ticks += [("11", HOUR - 1, 93.0), ("12", HOUR, 1.0)]
    trades = [
        ("x", "USDT/TRY", trade_id, MIDNIGHT + 3 * HOUR + offset, price, 2.0)
        for trade_id, offset, price in ticks
    ]
    candles = [
        candle(0, 90, 10),
        candle(1, 92, 30),
        candle(2, 91, 20),
        candle(4, 99, 100),
    ]
    candles.append(candle(1, 1, 1, fetched="2024-01-01"))
    return (
        frame(spark, "pair_requests", requests),
        listings,
        frame(spark, "market_trades", trades * 2),
        frame(spark, "market_candles", candles),
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, ["EUR/USDT", "USDC/USD", "USDT/EUR", "USDT/TRY"]),
        ({"hints": ["eur", None]}, ["EUR/USDT", "USDT/EUR"]),
        ({"hints": ["usdc", ""]}, ["USDC/USD"]),
        ({"fiats": ["BRL"]}, ["USDT/BRL"]),
        ({"exchanges": ["y"]}, []),
    ],
)
def test_lists_fiat_stablecoin_pairs(listings, warehouse, options, expected):
    pairs_df = markets.list_fiat_stable_markets(listings, warehouse, **options)
    assert rows(pairs_df, "symbol") == [(symbol,) for symbol in expected]
    assert rows(warehouse.read_report("exchanges_without_pairs")) == [("y", "no_pairs")]


def test_unknown_exchange_is_reported_and_skipped(listings, warehouse):
    assert (
        markets.list_fiat_stable_markets(listings, warehouse, ["X", "x"]).count() == 4
    )
    assert rows(warehouse.read_report("exchanges_without_pairs")) == [
        ("X", "unknown_exchange")
    ]


def test_history_prefers_trades_and_reports_unfulfilled_requests(
    history_inputs, warehouse
):
    unfulfilled_df = markets.load_market_history(*history_inputs, warehouse)
    assert rows(unfulfilled_df) == [
        (3, "x", None, "unlisted_pair"),
        (4, "x", "EUR/USDT", "empty_period"),
    ]
    table = markets.market_table(warehouse)
    assert rows(
        table.read(), "request_id", "label", "usdt_volume", "fiat_volume", "vwap"
    ) == [
        *[(1, "x_try_Usdt_2024-01-01_00:00", 60.0, 5480.0, 91.3333)] * 3,
        (2, "a/b_é", 6.0, 558.0, 93.0),
    ]
    assert Path(table.path, "exchange_folder=x").is_dir()
    header = "request_id,label,date,open,high,low,close,volume"
    lines = read_csv_lines(
        warehouse.export_folder(markets.MARKET_EXPORT), "tag=a_b_*", header
    )
    assert lines == ["2,a/b_é,2024-01-01 03:00:00,94.0,95.0,93.0,93.0,6.0"]


@pytest.mark.parametrize("export", [True, False])
def test_history_respects_export_and_upload_flags(history_inputs, warehouse, export):
    targets = {"table": "t", "export_name": "e"}
    markets.load_market_history(
        *history_inputs, warehouse, export=export, upload=not export, **targets
    )
    assert Path(warehouse.export_folder("e")).exists() == export
    assert markets.market_table(warehouse, "t").exists() != export


def test_long_requests_are_exported_in_parallel(spark, listings, warehouse):
    requests = [
        (
            request_id,
            "x",
            "usdt",
            "try",
            parse_ts("2024-01-01"),
            parse_ts("2025-01-01"),
            "year",
        )
        for request_id in range(4)
    ]
    candles_df = frame(
        spark, "market_candles", [candle(hour, hour, hour) for hour in range(3000)]
    )
    with override_config(spark, LARGE_INPUT_CONF):
        markets.export_market_candles(
            frame(spark, "pair_requests", requests), listings, candles_df, warehouse
        )
    assert len(list_data_files(warehouse.export_folder(markets.MARKET_EXPORT))) > 2
    assert markets.read_market_export(warehouse).count() == 12_000


def test_rejects_period_not_aligned_to_whole_minutes(history_inputs, warehouse):
    requests_df, *market_data = history_inputs
    misaligned_df = requests_df.withColumn("end_ts", expr("end_ts + INTERVAL 1 SECOND"))
    with pytest.raises(Exception, match="whole minutes"):
        markets.load_market_history(misaligned_df, *market_data, warehouse)


def test_upsert_does_not_overwrite_newer_fetch(spark, warehouse):
    final = [candle(0, None, 10), candle(1, 92, 30)]
    provisional = [candle(0, 88, 4, "2024-01-01 00:20")]
    for batch in (final, provisional, final):
        upsert_candles(frame(spark, "market_candles", batch), warehouse)
    assert rows(candle_table(warehouse).read(), "replaced", "close", "volume") == [
        (False, 92, 30),
        (True, None, 10),
    ]


def test_each_candle_is_either_valid_or_quarantined(spark, warehouse):
    candles = [
        candle(0, 90, 0),
        candle(0, -1, 5, "2024-01-01"),
        candle(1, 0, 5),
        candle(2, 0, None),
        candle(3, 90, -1),
    ]
    assert markets.validate_candles(
        frame(spark, "market_candles", candles), warehouse
    ) == (1, 3)
    assert rows(markets.valid_candles_table(warehouse).read(), "close", "volume") == [
        (90, 0)
    ]
    assert rows(markets.invalid_candles_table(warehouse).read(), "reason", "close") == [
        ("bad_price", 0),
        ("missing_value", 0),
        ("negative_volume", 90),
    ]
    markets.validate_candles(
        frame(spark, "market_candles", [candle(0, 0, 5), candle(1, 91, 5)]), warehouse
    )
    assert rows(markets.valid_candles_table(warehouse).read(), "close") == [(91,)]
    assert [
        ts.hour
        for (ts,) in rows(markets.invalid_candles_table(warehouse).read(), "date")
    ] == [0, 2, 3]


def test_refetched_hour_rewrites_only_its_day_partition(spark, warehouse):
    upsert_candles(
        frame(spark, "market_candles", [candle(hour, 90, 1) for hour in range(72)]),
        warehouse,
    )
    files_before = list_data_files(candle_table(warehouse).path)
    upsert_candles(
        frame(spark, "market_candles", [candle(30, 91, 2, "2024-03-01")]), warehouse
    )
    assert {
        file.parent.name
        for file in files_before ^ list_data_files(candle_table(warehouse).path)
    } == {"day=2024-01-02"}


def test_backfill_creates_one_partition_per_exchange_and_month(spark, warehouse):
    history = [
        (exchange, *candle(24 * day, 90, 1)[1:])
        for exchange in "xy"
        for day in range(60)
    ]
    upsert_candles(frame(spark, "market_candles", history), warehouse)
    table = candle_table(warehouse)
    partitions = {
        str(file.parent.relative_to(table.path)) for file in list_data_files(table.path)
    }
    assert partitions == {
        f"exchange_folder={exchange}/day=2024-0{month}"
        for exchange in "xy"
        for month in (1, 2)
    }
    assert table.read().count() == 120


def test_upsert_deduplicates_across_daily_and_monthly_partitions(spark, warehouse):
    for close, days in enumerate([[0], range(10), [0, 5, 10]], 1):
        batch = [candle(24 * day, close, 1, f"2024-02-0{close}") for day in days]
        upsert_candles(frame(spark, "market_candles", batch), warehouse)
    stored_rows = rows(
        candle_table(warehouse).read(), "date", "day", "close", "replaced"
    )
    assert [row[1:] for row in stored_rows] == [
        ("2024-01-01", 3, True),
        *[("2024-01", 3 if day == 5 else 2, day == 5) for day in range(1, 10)],
        ("2024-01", 3, False),
    ]


def test_repair_rerun_keeps_one_row_per_hour_by_source_priority(
    spark, history_inputs, warehouse
):
    _, _, trades_df, candles_df = history_inputs
    later_candle_df = frame(spark, "market_candles", [candle(7, 98, 1)])
    markets.repair_market_history(
        candles_df.union(later_candle_df), trades_df.limit(0), warehouse, "mine"
    )
    stored_rows = rows(
        markets.repair_market_history(candles_df, trades_df, warehouse, "mine"),
        "date",
        "source",
        "close",
    )
    assert [row[1] for row in stored_rows] == ["candle"] * 3 + [
        "trades",
        "candle",
        "carried",
        "carried",
        "candle",
    ]
    assert [row[2] for row in stored_rows[4:]] == [99, 99, 99, 98]
    assert Path(warehouse.root, "mine", "exchange_folder=x").is_dir()
