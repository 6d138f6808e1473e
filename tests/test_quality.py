"""Test the feed data quality checks on hand-written cases. The lookalike symbols and malformed files are synthetic."""

from tests.support import parse_ts, frame, rows
from tidepeg.analytics.quality import summarize_landing_outcomes, find_lookalike_tokens


def test_each_lookalike_symbol_maps_to_imitated_coin(spark):
    expected = {
        "USD\N{CYRILLIC CAPITAL LETTER ES}": ("USDC", "looks_equal"),
        "USD\N{CYRILLIC CAPITAL LETTER ER}": ("USDP", "looks_equal"),
        "U\N{CYRILLIC CAPITAL LETTER DZE}D\N{CYRILLIC CAPITAL LETTER TE}": (
            "USDT",
            "looks_equal",
        ),
        "d\N{CYRILLIC SMALL LETTER A}i ": ("DAI", "looks_equal"),
        "GU\N{ZERO WIDTH SPACE}SD": ("GUSD", "looks_equal"),
        "claim TUSD.x": ("TUSD", "names_coin"),
        "BUSO": ("BUSD", "one_edit"),
    }
    symbols = [*expected, "USDT", "RAI", "DAILY", "", None]
    transfers = [
        ("t", event_index, parse_ts("2024-01-01"), "a", "b", symbol)
        for event_index, symbol in enumerate(symbols)
    ]
    actual = rows(
        find_lookalike_tokens(frame(spark, "token_transfers", transfers)),
        "symbol",
        "imitates",
        "likeness",
    )
    assert {
        symbol: (coin, match_type) for symbol, coin, match_type in actual
    } == expected


def test_landing_summary_counts_unknown_kinds_and_json_with_trailing_data(spark):
    valid_json = '{"records":[]}'
    payloads = [
        ("flows", valid_json),
        ("flows", f'{valid_json},"x":1'),
        ("flows", f"{valid_json},{valid_json}"),
        ("ticker", valid_json),
    ]
    files_df = frame(
        spark,
        "landed_files",
        [
            (n, kind, parse_ts("2024-04-01"), body)
            for n, (kind, body) in enumerate(payloads)
        ],
    )
    assert rows(summarize_landing_outcomes(files_df).drop("day")) == [
        ("flows", "malformed_json", 2),
        ("flows", "usable", 1),
        ("ticker", "unknown_kind", 1),
    ]
