"""Tests for wallet registry loads, using synthetic addresses and hand-computed expected results."""

import pytest

from tests.support import parse_ts, frame, rows, crash_before_write
from tidepeg.operators.wallets import WalletSearch
from tidepeg.plans import wallets
from tidepeg.plans.wallets import WalletLoadResult

REGISTERED_WALLETS = [
    (None, "lost", "CEX"),
    ("0xB2", "old name", None),
    ("0xb2", None, "CEX"),
    ("0xff", "other", "OTC"),
]
NEW_WALLETS = [("0xa1", "binance 14", "CEX"), ("0xf6", "binance 9", "CEX")]


@pytest.fixture
def chain(spark):
    labels = [
        ("0xA1", "Binance Hot_Wallet"),
        ("0xA1", "Binance 14"),
        ("0xa1", "Binance Cold"),
        ("0xb2", "Binance-Peg"),
    ]
    labels += [
        ("0xc3", "binance 7"),
        ("0xd4", "binance"),
        ("0xe5", "binance 8"),
        ("0xf6", "binance 9"),
    ]
    labels += [(None, "binance 0"), ("0xc3", "Quolvex 1")]
    transactions = [
        ("0xa1", "2022-01-01"),
        ("0xa1", "2023-06-01"),
        ("0xB2", "2024-12-31"),
        ("0xc3", "2024-12-31 00:00:01"),
    ]
    transactions += [
        ("0xd4", "2023-06-01"),
        ("0xF6", "2023-06-01"),
        (None, "2023-06-01"),
    ]
    return (
        frame(
            spark,
            "address_labels",
            [{"address": address, "address_name": name} for address, name in labels],
        ),
        frame(
            spark,
            "chain_transactions",
            [
                {"to_address": dst, "block_timestamp": parse_ts(time)}
                for dst, time in transactions
            ],
        ),
    )


@pytest.fixture
def registry(spark, warehouse):
    return wallets.seed_registry(
        frame(spark, "wallet_registry", REGISTERED_WALLETS), warehouse
    )


def test_load_inserts_only_missing_wallets_and_is_idempotent(chain, registry):
    assert wallets.load_wallets(*chain, registry) == WalletLoadResult(
        found=3, inserted=2
    )
    assert wallets.load_wallets(*chain, registry) == WalletLoadResult(
        found=3, inserted=0
    )
    assert sorted(rows(registry.read()), key=str) == sorted(
        REGISTERED_WALLETS + NEW_WALLETS, key=str
    )


def test_load_with_custom_exchange_and_time_range(chain, warehouse):
    registry = wallets.registry_table(warehouse, "quolvex_wallets")
    wallets.load_wallets(
        *chain,
        registry,
        WalletSearch("QUOLVEX", parse_ts("2024-01-01"), parse_ts("2025-01-01"))
    )
    assert rows(registry.read()) == [("0xc3", "quolvex 1", "CEX")]


def test_paginated_load_resumes_from_any_offset(chain, warehouse, registry):
    def load_pages(**kwargs):
        return wallets.load_wallet_pages(
            *chain, warehouse, registry, "may", page_size=2, **kwargs
        )

    assert load_pages(pages=1) == WalletLoadResult(found=2, inserted=1)
    with crash_before_write(registry.name):
        load_pages(offset=2)
    assert load_pages(offset=1) == WalletLoadResult(found=2, inserted=1)
    assert rows(warehouse.read_report("wallet_pages")) == [(0, 1, 0), (1, 1, 1)]
    assert load_pages() == WalletLoadResult(found=3, inserted=0)
    assert registry.read().count() == len(REGISTERED_WALLETS + NEW_WALLETS)
    assert rows(
        wallets.wallet_pages(warehouse, "may", 2),
        "rownum",
        "page",
        "address",
        "inserted",
    ) == [
        (1, 0, "0xa1", True),
        (2, 0, "0xb2", False),
        (3, 1, "0xf6", True),
    ]


def test_rebuild_recovers_from_crash_and_is_idempotent(chain, warehouse, registry):
    with crash_before_write(registry.name):
        wallets.rebuild_registry(*chain, warehouse, registry, "may")
    registry.write(registry.read().limit(0), "replace")
    actions = rows(
        wallets.rebuild_registry(*chain, warehouse, registry, "may"),
        "address",
        "action",
    )
    assert actions == [
        ("0xa1", "inserted"),
        ("0xb2", "updated"),
        ("0xf6", "inserted"),
        ("0xff", "kept"),
    ]
    rebuilt_rows = rows(registry.read())
    assert rebuilt_rows == sorted(
        [*NEW_WALLETS, ("0xb2", "binance-peg", "CEX"), ("0xff", "other", "OTC")]
    )
    second_rebuild = wallets.rebuild_registry(*chain, warehouse, registry, "june")
    assert set(rows(second_rebuild, "action")) == {("unchanged",), ("kept",)}
    assert rows(registry.read()) == rebuilt_rows
    assert rows(wallets.missing_address_table(warehouse, registry).read()) == [
        (None, "lost", "CEX", "may")
    ]


def test_rerunning_old_rebuild_preserves_newer_wallets(
    spark, chain, warehouse, registry
):
    wallets.rebuild_registry(*chain, warehouse, registry, "may")
    registry.write(frame(spark, "wallet_registry", [("0x99", "added by hand", "CEX")]))
    rows_before = rows(registry.read())
    wallets.rebuild_registry(*chain, warehouse, registry, "may")
    assert rows(registry.read()) == rows_before
