"""Tests for holding ages, checked against a per-transfer FIFO simulation."""

import re
from collections import defaultdict, deque

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import (
    LARGE_INPUT_CONF,
    parse_ts,
    frame,
    get_physical_plan,
    rows,
    fetch_sql_rows,
)
from tidepeg.analytics.holdings import compute_holding_ages
from tidepeg.functions.assets import ZERO_ADDRESS
from tidepeg.queries.fragments import DECIMAL_USDT_PAYMENTS_CTE, OPENING_HOLDINGS_CTE
from tidepeg.queries.holdings import transfer_holding_age
from tidepeg.session import override_config


def test_transfers_consume_lots_in_fifo_order(spark, tables):
    lots, expected = defaultdict(deque), []
    for _, address, amount in fetch_sql_rows(
        tables, f"WITH {OPENING_HOLDINGS_CTE} FROM opening WHERE symbol = 'USDT'"
    ):
        lots[address].append((None, amount))
    transfers_sql = f"""WITH {DECIMAL_USDT_PAYMENTS_CTE}
        SELECT block_timestamp, tx_hash, event_index, from_address, to_address, amount
        FROM paid WHERE from_address IS DISTINCT FROM to_address"""
    for timestamp, tx_hash, event_index, sender, receiver, amount in fetch_sql_rows(
        tables, transfers_sql
    ):
        remaining = amount
        from_opening = 0
        from_receipts = 0
        weighted_age_sum = 0.0
        while remaining and lots[sender]:
            received_at, lot_amount = lots[sender].popleft()
            spent = min(remaining, lot_amount)
            remaining -= spent
            if lot_amount > spent:
                lots[sender].appendleft((received_at, lot_amount - spent))
            if received_at is None:
                from_opening += spent
            else:
                from_receipts += spent
                weighted_age_sum += (
                    float(spent) * (timestamp - received_at).total_seconds()
                )
        lots[receiver].append((timestamp, amount))
        if sender not in (None, ZERO_ADDRESS):
            age = (
                pytest.approx(weighted_age_sum / float(from_receipts), rel=1e-9)
                if from_receipts
                else None
            )
            expected.append(
                (
                    tx_hash,
                    event_index,
                    sender,
                    amount,
                    from_opening,
                    from_receipts,
                    remaining,
                    age,
                )
            )
    assert rows(transfer_holding_age(spark, tables)) == sorted(
        expected, key=lambda row: row[:2]
    )


def test_tx_hash_breaks_timestamp_ties_lexicographically_and_is_shuffled_only_twice(
    spark, monkeypatch, capsys
):
    transfers = [("0xAB", "a", "b"), ("0xaa", "b", "a"), ("0xb", "a", "b")]
    transfers_df = frame(
        spark,
        "token_transfers",
        [(tx, 0, parse_ts("2024-01-01"), a, b, "USDT", 5.0) for tx, a, b in transfers],
    )
    original_observe = DataFrame.observe

    def explain_and_observe(df, *metrics):
        df.explain("formatted")
        return original_observe(df, *metrics)

    monkeypatch.setattr(DataFrame, "observe", explain_and_observe)
    with override_config(spark, LARGE_INPUT_CONF):
        ages_df = compute_holding_ages(
            transfers_df, frame(spark, "opening_balances", [])
        )
        ages_df.explain("formatted")
        assert rows(ages_df, "tx_hash", "from_receipts") == [
            ("0xAB", 0),
            ("0xaa", 5),
            ("0xb", 5),
        ]
    shuffle_inputs = re.findall(r"\) Exchange\s+Input .*", capsys.readouterr().out)
    assert sum("tx_hash" in columns for columns in shuffle_inputs) == 2


def test_ordered_transfers_are_scanned_once_each_for_hours_receipts_and_payments(
    spark, awkward_tables
):
    with override_config(spark, LARGE_INPUT_CONF):
        plan = get_physical_plan(transfer_holding_age(spark, awkward_tables))
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "balance" not in line
    ]
    assert (len(scans), plan.count("Exchange"), plan.count("Join")) == (3, 4, 0)


def test_handles_null_duplicate_and_dust_transfers(spark):
    # The transfers are synthetic test data.
    transfers = [
        ("a", "09:00:00", "0xME", None, 3.0),
        ("b", "10:00:00", "0xme", "", 4.0),
        ("c", "10:10:00.7", None, "0xme", 6.0),
        ("d", "10:15:00", ZERO_ADDRESS, "0xme", 1e-9),
        ("e", "10:20:00", ZERO_ADDRESS, "0xme", 2.0),
        ("f", "10:25:00", "0xme", "0xyou", 1e-9),
        ("g", "10:30:00.2", "0xme", "0xyou", 4.0),
        ("h", "10:40:00", "0xme", "0xME", 1.0),
        ("i", "10:50:00", "0xme", "0xyou", None),
        ("j", "12:00:00", "0xme", "0xyou", 5.0),
        ("k", "13:00:00", "0xme", "0xyou", 1.0),
        ("k", "14:00:00", "", None, 1.0),
        (None, None, "0xyou", None, 1.0),
    ]
    input_rows = [
        (tx, 0, time and parse_ts(f"2024-01-01 {time}"), a, b, "USDT", amount)
        for tx, time, a, b, amount in transfers
    ]
    balances_df = frame(
        spark,
        "opening_balances",
        [("0xMe", "USDT", balance) for balance in (5.0, 2.0, None)],
    )
    assert rows(
        compute_holding_ages(
            frame(spark, "token_transfers", input_rows * 2), balances_df
        ).drop("event_index")
    ) == [
        (None, "0xyou", 1, 0, 0, 1, None),
        ("a", "0xme", 3, 3, 0, 0, None),
        ("b", "0xme", 4, 2, 0, 2, None),
        ("f", "0xme", 0, 0, 0, 0, None),
        ("g", "0xme", 4, 0, 4, 0, 1199),
        ("j", "0xme", 5, 0, 4, 1, (6599 + 6000) / 2),
        ("k", "", 1, 0, 1, 0, 14400),
        ("k", "0xme", 1, 0, 0, 1, None),
    ]
