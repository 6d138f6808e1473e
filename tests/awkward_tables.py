"""Generators for small edge-case input tables with ties, nulls, duplicates, boundary values and malformed text.

All addresses, names and corrupted responses are synthetic test data.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta

from tests.support import parse_ts
from tidepeg.functions.assets import ZERO_ADDRESS

ADDRESSES = [f"0x{'ab' * 18}{i:04x}" for i in range(60)]
ENTITIES = [
    "binance",
    "Binance",
    "quolvex",
    "quolvex us",
    "a-b",
    'say "hi", 東',
    "unlabelled",
    "",
    None,
]
TAGS = [
    None,
    "",
    " ",
    "\tq1 ",
    "a/b",
    "a_b",
    "50% = x:y",
    "fête 春",
    'two\nlines, "quoted"',
    "..",
    "long " * 80,
]
EXCHANGES = ["quolvex", "Quolvex", "tarn/mira é", ""]
SYMBOLS = [
    "USDT/USD",
    "USD/USDT",
    "EUR/USDT",
    "USDC/USD",
    "BTC/USDT",
    "usdt/usd",
    "USDT/USD:USD",
    "USDT/USD/X",
    "USDT",
]
INVALID_NUMBERS = [
    ".",
    "",
    "NaN",
    "Infinity",
    "1d",
    "4,25",
    "1e999",
    "0x10",
    "\t3",
    "3\n",
    "٣",
    None,
]
EDGE_CASE_NUMBERS = [" 4.25 ", "-.5", "12.", "1e1", "+3", "-0"]
INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-1-05",
    "2024-01-05 ",
    "2024-01-05\n",
    "2024-01",
    "0000-01-01",
    "20240105",
]


def _randomize_case(rng: random.Random, address: str | None) -> str | None:
    return address and rng.choice(
        [address, address, address.upper(), address.replace("a", "A")]
    )


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 15
    rng.shuffle(rows)
    return rows


def _to_epoch_millis(dt: datetime) -> int:
    return int(dt.replace(tzinfo=UTC).timestamp()) * 1000


def _generate_transfers(rng: random.Random) -> list:
    base_times = [
        parse_ts(text)
        for text in (
            "2024-01-02 00:30",
            "2024-01-31 23:30",
            "2024-02-29 23:00",
            "2024-03-30 12:30",
        )
    ]
    offsets = [
        0,
        0,
        1,
        -1,
        1800,
        -1800,
        1801,
        3600,
        3601,
        5400,
        86_400,
        -86_400,
        86_401,
    ]
    address_pool = ADDRESSES + ADDRESSES[:6] * 10 + [ZERO_ADDRESS, None] * 3
    rows = []
    for i in range(1500):
        event_time = rng.choice(base_times) + timedelta(seconds=rng.choice(offsets))
        if i % 3 == 0:
            event_time = parse_ts("2024-01-01") + timedelta(
                hours=rng.randrange(24 * 91)
            )
        symbol = rng.choice(["USDT"] * 12 + ["USDC", "DAI", "usdt", "USDT ", None])
        amount = rng.choice(
            [
                100.0,
                100.0,
                250.5,
                round(rng.uniform(0, 900), 7),
                0.0,
                None,
                4e-7,
                1.0000005,
            ]
        )
        if i % 400 == 7:
            symbol, amount = "DAI", 1e23
        inserted_at = event_time + timedelta(
            minutes=rng.choice([0, 30, 60, 20_000, 90_000])
        )
        address_pair = [
            _randomize_case(rng, rng.choice(address_pool)) for _ in range(2)
        ]
        rows.append(
            (
                f"0x{i // 3:04x}",
                i % 3 * 5,
                event_time,
                *address_pair,
                symbol,
                amount,
                inserted_at,
            )
        )
    return _add_duplicates(rng, rows)


def _generate_labels(rng: random.Random) -> list:
    roles = [
        " hot_wallet",
        " Hot_Wallet 2",
        "-deposit_wallet",
        " DEPOSIT_WALLET",
        "",
        "us",
        "\tcold",
        "_7",
    ]
    types = ["cex", "cex", "dex", "CEX", None]
    rows = []
    for address in (
        ADDRESSES[:4]
        + ADDRESSES[10:30]
        + rng.choices(ADDRESSES[:4] + ADDRESSES[10:30], k=25)
        + [None] * 3
    ):
        name = rng.choice(
            [None, " binance 1"]
            + [f"{entity}{rng.choice(roles)}" for entity in ENTITIES[:5] * 2 + [""]]
        )
        rows.append(
            (
                _randomize_case(rng, address),
                rng.choice(ENTITIES),
                name,
                rng.choice(types),
            )
        )
    return rows + rng.choices(rows, k=5)


def _generate_transactions(rng: random.Random) -> list:
    timestamps = [
        "2021-12-31 23:59:59",
        "2022-01-01",
        "2024-04-01",
        "2024-03-31 23:59:59",
    ]
    timestamps += ["2024-12-31", "2024-12-31 00:00:01"]
    rows = [("0xlast", parse_ts("2025-04-01"), ADDRESSES[0], None, 0.0)]
    for i in range(90):
        address_pair = _randomize_case(rng, rng.choice(ADDRESSES[:5])), _randomize_case(
            rng, rng.choice([*ADDRESSES[:40], None])
        )
        rows.append(
            (
                f"0x{i:04x}",
                parse_ts(rng.choice(timestamps)),
                *address_pair,
                rng.choice([0.0, 1.5]),
            )
        )
    return rows


def _generate_flow_requests(rng: random.Random) -> list:
    valid_timestamps = [
        "2024-01-02 00:30",
        "2024-01-03 00:30",
        "2024-01-03 00:31",
        "2024-01-06 00:00",
    ]
    timestamps = valid_timestamps * 4 + [
        None,
        "2024-02-30 00:00",
        "2024-01-02 24:00",
        " 2024-01-02 00:30",
        "2024-01-02 0:30",
    ]
    flag_values = ["y", " Y\t", "y", "yes", "n", "", None]
    table_names = [None, " ", " review ", "a/../b"]
    periods = [(rng.choice(timestamps), rng.choice(timestamps)) for _ in range(40)] + [
        ("1900-01-01 00:00", "2999-01-01 00:00")
    ]
    return [
        (
            request_id,
            *period,
            rng.choice(TAGS),
            rng.choice(table_names),
            rng.choice(flag_values),
            rng.choice(flag_values),
        )
        for request_id, period in enumerate(periods)
    ]


def _generate_observations(rng: random.Random) -> list:
    days = [str(date(2024, 1, 1) + timedelta(days=n)) for n in range(75)] + [
        "1967-12-31",
        "1968-01-01",
        "2025-04-09",
    ]
    curve_series = [
        f"{curve}Y{tenor}"
        for curve in ("C", "")
        for tenor in ("01", "02", "05", "10", "30")
    ]
    constant_series = {"FLAT": "2.10", "HOLIDAYS": ".", "SILENT": None}
    fetch_times = [
        parse_ts("2024-01-31 23:59:59"),
        parse_ts("2024-02-01"),
        parse_ts("2024-03-01"),
    ]
    rows = []
    for series_id in [
        "DGS10",
        "DGS2",
        "FEDFUNDS",
        "RRPONTSYD",
        "dgs10",
        "A",
        "B_A",
        "A_B",
        "A_A_spread",
        *curve_series,
        *constant_series,
    ]:
        for day in rng.choices(
            days, k=8 if series_id == "FEDFUNDS" else 170
        ) + rng.choices(INVALID_DATES, k=3):
            valid_value = f"{rng.uniform(3, 5):.2f}"
            value = rng.choice(
                [valid_value] * 6
                + [rng.choice(EDGE_CASE_NUMBERS), *rng.choices(INVALID_NUMBERS, k=2)]
            )
            is_missing = series_id == "DGS2" and day is not None and day <= "2024-01-12"
            rows.append(
                (
                    series_id,
                    day,
                    None if is_missing else constant_series.get(series_id, value),
                    rng.choice(fetch_times),
                )
            )
    return _add_duplicates(rng, rows)


def _generate_spread_pairs(rng: random.Random) -> list:
    # The first two pairs differ but produce the same spread name; the third collides with an existing series name.
    pairs = [
        ("A_B", "A"),
        ("A", "B_A"),
        ("A", "A"),
        ("A_B_A_spread", "A_A_spread"),
        ("DGS10", "DGS2"),
    ] * 3
    series_ids = [
        "DGS10",
        "FEDFUNDS",
        "FLAT",
        "HOLIDAYS",
        "SILENT",
        "DGS2 ",
        None,
        "A_B_A_spread",
        "DGS10_DGS2_spread",
    ]
    series_ids.append("A_B_A_spread_A_A_spread_spread")
    pairs += [(rng.choice(series_ids), rng.choice(series_ids)) for _ in range(40)]
    rng.shuffle(pairs)
    return [(i * 40_000 - 9, *pair) for i, pair in enumerate(pairs)]


def _generate_hours() -> list[datetime]:
    return [parse_ts("2024-02-29 12:00") + timedelta(hours=n) for n in range(30)]


def _generate_trades(rng: random.Random) -> list:
    rows = []
    for exchange in EXCHANGES[:3]:
        for symbol in SYMBOLS[:3]:
            for trade_id in range(70):
                timestamp_ms = _to_epoch_millis(
                    rng.choice(_generate_hours()[10:15])
                ) + rng.choice([0, 0, -1, 1, 900_000, 1_799_999, 1_800_000])
                price = rng.choice([0.5, 1.0, 1.0, 1.25, 2.0, 0.0, -1.0, None])
                amount = rng.choice([1.0, 2.5, 8.0, 0.0, None])
                side = rng.choice(["buy", "sell", "BUY", None])
                rows.append(
                    (exchange, symbol, str(trade_id), timestamp_ms, price, amount, side)
                )
    return _add_duplicates(rng, rows)


def _generate_candles(rng: random.Random) -> list:
    prices = [0.5, 0.995, 1.0, 1.005, 1.25, 2.0] * 3 + [0.0, -1.0, None]
    rows = []
    for market in [
        (exchange, symbol) for exchange in EXCHANGES for symbol in SYMBOLS[:7]
    ]:
        for hour in rng.sample(_generate_hours(), 24):
            for delay_minutes in rng.sample(
                [20, 59, 60, 30_000], rng.choice([1, 1, 2, 3])
            ):
                volume = rng.choice([200.0, 400.0, 1000.0, 200.0, 0.0, -200.0, None])
                fetched_at = hour + timedelta(minutes=delay_minutes)
                rows.append(
                    (
                        *market,
                        _to_epoch_millis(hour),
                        *rng.choices(prices, k=4),
                        volume,
                        fetched_at,
                    )
                )
    return _add_duplicates(rng, rows)


def _generate_pair_requests(rng: random.Random) -> list:
    asset_pairs = [
        ("usd", "usdt"),
        ("USDT", "eur"),
        (" Usdt\t", "USD "),
        ("btc", "usdt"),
        ("rub", "usdt"),
        ("", ""),
    ]
    rows = [
        (
            -1,
            "quolvex",
            "usd",
            "usdc",
            parse_ts("1900-01-01"),
            parse_ts("2999-01-01"),
            None,
        )
    ]
    for request_id in range(150):
        start = rng.choice(_generate_hours()[8:17]) + timedelta(
            minutes=rng.choice([0, 0, 15, 29, 30])
        )
        end = start + timedelta(
            minutes=rng.choice([0, -10, -120, 1, 15, 30, 60, 90, 300])
        )
        exchange = rng.choice([*EXCHANGES, " quolvex ", "nowhere"])
        rows.append(
            (
                request_id,
                exchange,
                *rng.choice(asset_pairs),
                start,
                end,
                rng.choice(TAGS),
            )
        )
    return rows


def _generate_document(rng: random.Random, kind: str) -> dict:
    def make_sparse_record(**fields) -> dict:
        return {
            key: rng.choice([value] * 12 + [None])
            for key, value in fields.items()
            if rng.random() > 0.05
        }

    def make_records(factory) -> list:
        return [rng.choice([factory()] * 15 + [None]) for _ in range(rng.randrange(7))]

    def make_flow() -> dict:
        timestamps = [
            "2024-04-01 10:00:00",
            "2024-04-01T00:30:00.1234567+02:00",
            "2024-04-01T10:00:00.5Z",
            "2024-04-01",
            "",
        ]
        timestamps += [
            "2024-02-30 10:00:00",
            "2024-04-01 24:00:00",
            "2024-04-01 10:00:00-0530",
            "2024-04-01 10:00:00 CET",
        ]
        amount = rng.choice([12, 1.5, 1e30, *INVALID_NUMBERS, *EDGE_CASE_NUMBERS])
        return make_sparse_record(
            date=rng.choice(timestamps),
            tx_hash="0x1",
            from_entity="None",
            to_address="",
            usdt_amount=amount,
        )

    def make_observation() -> dict:
        days = [
            "2024-01-05",
            "1968-01-01",
            "1967-12-31",
            "2025-04-08",
            "2025-04-09",
        ] * 3
        return make_sparse_record(
            date=rng.choice(days + INVALID_DATES),
            value=rng.choice(INVALID_NUMBERS + EDGE_CASE_NUMBERS),
        )

    def make_trade() -> dict:
        return make_sparse_record(
            id=rng.choice(["1", "01", "2"]),
            timestamp=timestamp_ms,
            price=rng.random(),
            amount=2,
            side="buy",
        )

    def make_candle() -> list:
        return [
            rng.choice([timestamp_ms, timestamp_ms + 3_600_000, None]),
            rng.random(),
            2,
            None,
            4,
            5,
            6,
        ][: rng.randrange(8)]

    market = {"exchange": rng.choice(EXCHANGES[:2]), "symbol": "USDT/TRY"}
    timestamp_ms = _to_epoch_millis(parse_ts("2024-04-01"))
    factories = {
        "observations": make_observation,
        "trades": make_trade,
        "ohlcv": make_candle,
    }
    if kind == "markets":
        symbols = rng.sample(
            ["USDT/TRY", "usdt/try ", "币/USDT", 'a"b', ""], rng.randrange(6)
        )
        return make_sparse_record(
            **market,
            markets={
                symbol: rng.choice([{}, {"spot": True}, None]) for symbol in symbols
            },
        )
    if kind == "flows":
        return make_sparse_record(tag=rng.choice(TAGS), records=make_records(make_flow))
    return make_sparse_record(
        series_id="DGS10",
        unknown=[{"closed": True}],
        **market,
        **{kind: make_records(factories[kind])},
    )


def _generate_csv(rng: random.Random) -> str:
    timestamps = [
        "2024-04-01 10:00:00",
        "2024-04-01 10:00:00+02:00",
        "1711929600000",
        "2024-04-01T10:00:00",
        "1.7e12",
        "",
    ]
    header = rng.sample(
        [
            "date",
            "timestamp",
            "datetime",
            "Date_UTC_Time",
            "Date",
            "open",
            "close",
            "volume",
        ],
        4,
    )
    lines = [header]
    numbers = [*EDGE_CASE_NUMBERS, "NaN", ""]
    for _ in range(6):
        cells = [
            rng.choice(numbers if name in ("open", "close", "volume") else timestamps)
            for name in header
        ]
        lines.append(rng.choice([cells] * 6 + [cells[:2], [*cells, ""], []]))
    return "\n".join(",".join(line) for line in lines) + rng.choice(["", "\n"])


def _generate_landed_files(rng: random.Random) -> list:
    rows = []
    for file_id, kind in enumerate(
        ["observations", "markets", "trades", "ohlcv", "flows", "candle_csv"] * 70
    ):
        body = (
            _generate_csv(rng)
            if kind == "candle_csv"
            else json.dumps(_generate_document(rng, kind), indent=rng.choice([None, 1]))
        )
        malformed_bodies = [None, "", "<html>busy</html>", '{"error":429}', "null"]
        malformed_bodies += [body[:-1], body + "}", body + body, f"[{body}]"]
        landed_at = parse_ts("2024-04-01") + timedelta(days=rng.randrange(5))
        rows.append(
            (file_id, kind, landed_at, rng.choice([body] * 25 + malformed_bodies))
        )
    return rows


def _generate_opening_balances(rng: random.Random) -> list:
    holders = rng.choices(ADDRESSES, k=70) + [ZERO_ADDRESS, "0xidle"] * 3
    symbols = ["USDT"] * 4 + ["USDC", "GUSD", "usdt"]
    balances = [100.0, 100.0, 5000.1234567, 4e-7, 0.0, None, 1e18]
    return [
        (_randomize_case(rng, address), rng.choice(symbols), rng.choice(balances))
        for address in holders
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    registered_addresses = [*rng.choices(ADDRESSES[:50], k=18), ADDRESSES[0], None]
    listings = [
        (exchange, symbol)
        for exchange in EXCHANGES
        for symbol in rng.sample(SYMBOLS + ["TRY/USDT"], 8)
    ]
    return {
        "token_transfers": _generate_transfers(rng),
        "chain_transactions": _generate_transactions(rng),
        "address_labels": _generate_labels(rng),
        "wallet_registry": [
            (
                _randomize_case(rng, address),
                rng.choice(["binance hot_wallet", "Old", None]),
                rng.choice(["CEX", None]),
            )
            for address in registered_addresses + registered_addresses[:4]
        ],
        "flow_requests": _generate_flow_requests(rng),
        "rate_observations": _generate_observations(rng),
        "spread_pairs": _generate_spread_pairs(rng),
        "exchange_markets": _add_duplicates(rng, [*listings, ("bare", "BTC/ETH")]),
        "market_trades": _generate_trades(rng),
        "market_candles": _generate_candles(rng),
        "pair_requests": _generate_pair_requests(rng),
        "landed_files": _generate_landed_files(rng),
        "opening_balances": _generate_opening_balances(rng),
    }
