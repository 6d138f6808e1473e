"""Tests for streaming jobs with out-of-order data, duplicate deliveries and crashes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tests.support import (
    assert_same_table,
    parse_ts,
    list_data_files,
    frame,
    get_physical_plan,
    rows,
    run_sql,
    crash_after_write,
)
from tidepeg import Inputs
from tidepeg.plans.wallets import registry_table, seed_registry
from tidepeg.queries import streams
from tidepeg.queries.wallets import WALLET_REGISTRY_LOAD_SQL
from tidepeg.scratch import Staged
from tidepeg.sources.inputs import SCHEMAS
from tidepeg.streaming import rates, trades, transfers, wallets
from tidepeg.streaming.feeds import ParquetStreamSource
from tidepeg.streaming.runtime import StreamOptions


@pytest.fixture
def inputs(spark, awkward_tables):
    return Inputs(spark, awkward_tables)


@pytest.fixture
def rough_ride(spark, tmp_path, inputs):
    """Return a runner that streams a table out of order with duplicates, optionally crashing once between write and checkpoint."""

    def run_with_faults(source, job, crash_table=None):
        feed = ParquetStreamSource(spark, str(tmp_path / "feed"), SCHEMAS[source])
        bucket = pmod(F.hash("*"), lit(3))
        for bucket_ids in ([2], [0, 2], [1, 0]):
            feed.deliver(
                inputs[source]
                .withColumn("lot", bucket)
                .filter(col("lot").isin(bucket_ids))
                .drop("lot")
            )
            if crash_table and bucket_ids == [0, 2]:
                with crash_after_write(crash_table.name):
                    job(feed.stream()).awaitTermination()
            job(feed.stream()).awaitTermination()

    return run_with_faults


def assert_matches_sql(actual, inputs, sql):
    expected = run_sql(inputs.location, sql)
    assert_same_table(actual.select(*expected.column_names), expected)


def test_labelled_flows(inputs, warehouse, rough_ride):
    table = transfers.get_live_flows_table(warehouse)
    labels = inputs["address_labels"]
    rough_ride(
        "token_transfers",
        lambda stream: transfers.label_transfer_stream(stream, labels, warehouse),
        table,
    )
    assert_matches_sql(table.read(), inputs, streams.STREAM_LABELLED_FLOWS_SQL)


def test_hourly_inflow(inputs, warehouse, rough_ride):
    table = transfers.get_hourly_inflow_table(warehouse)
    labels = inputs["address_labels"]
    rough_ride(
        "token_transfers",
        lambda stream: transfers.track_hourly_inflow(stream, labels, warehouse),
        table,
    )
    assert_matches_sql(table.read(), inputs, streams.STREAM_HOURLY_ENTITY_INFLOW_SQL)


def test_sessions(inputs, warehouse, rough_ride):
    table = transfers.get_sessions_table(warehouse)
    rough_ride(
        "token_transfers",
        lambda stream: transfers.track_sessions(stream, warehouse),
        table,
    )
    assert_matches_sql(table.read(), inputs, streams.STREAM_SENDER_SESSIONS_SQL)


def test_pass_through(inputs, warehouse, rough_ride):
    rough_ride(
        "token_transfers",
        lambda stream: transfers.alert_pass_through(stream, warehouse),
    )
    assert_matches_sql(
        transfers.get_pass_through_table(warehouse).read(),
        inputs,
        streams.STREAM_PASS_THROUGH_MATCH_SQL,
    )


def test_sliding_vwap(inputs, warehouse, rough_ride):
    table = trades.get_sliding_vwap_table(warehouse)
    rough_ride(
        "market_trades",
        lambda stream: trades.track_sliding_vwap(stream, warehouse),
        table,
    )
    assert_matches_sql(table.read(), inputs, streams.STREAM_SLIDING_VWAP_SQL)


def test_latest_rates(inputs, warehouse, rough_ride):
    table = rates.get_latest_rates_table(warehouse)
    rough_ride(
        "rate_observations",
        lambda stream: rates.track_latest_rates(stream, warehouse),
        table,
    )
    assert_matches_sql(
        rates.latest_rates(warehouse), inputs, streams.STREAM_LATEST_RATES_SQL
    )


@pytest.mark.parametrize(
    "last_written", [wallets.get_discoveries_table, registry_table]
)
def test_wallet_discovery(inputs, warehouse, rough_ride, last_written):
    registry = seed_registry(inputs["wallet_registry"], warehouse)
    labels = inputs["address_labels"]
    rough_ride(
        "chain_transactions",
        lambda stream: wallets.discover_wallets(stream, labels, warehouse, registry),
        last_written(warehouse),
    )
    assert_matches_sql(
        wallets.read_discovered_wallets(warehouse),
        inputs,
        streams.STREAM_WALLET_DISCOVERY_SQL,
    )
    assert_matches_sql(registry.read(), inputs, WALLET_REGISTRY_LOAD_SQL)


def test_replayed_batch_preserves_already_registered_wallets(
    spark, warehouse, tmp_path
):
    feed = ParquetStreamSource(
        spark, str(tmp_path / "feed"), SCHEMAS["chain_transactions"]
    )
    registry = registry_table(warehouse)
    labels = frame(
        spark,
        "address_labels",
        [("0xa", None, "binance 1"), ("0xb", None, "binance 2")],
    )
    early_ts = parse_ts("2023-01-01")
    late_ts = parse_ts("2023-06-01")

    def process_batch(*records):
        feed.deliver(
            frame(
                spark,
                "chain_transactions",
                [("t", time, "0xc", wallet) for wallet, time in records],
            )
        )
        wallets.discover_wallets(
            feed.stream(), labels, warehouse, registry
        ).awaitTermination()

    process_batch(("0xa", late_ts))
    with crash_after_write(registry.name):
        process_batch(("0xa", early_ts), ("0xb", late_ts))
    process_batch()
    assert rows(
        wallets.read_discovered_wallets(warehouse), "address", "first_seen"
    ) == [("0xa", early_ts), ("0xb", late_ts)]
    assert registry.read().count() == 2


@pytest.fixture
def feed(spark, tmp_path):
    return ParquetStreamSource(
        spark, str(tmp_path / "feed"), SCHEMAS["token_transfers"]
    )


def deliver_transfers(feed, *records):
    feed.deliver(
        frame(
            feed.spark,
            "token_transfers",
            [
                (time, 0, parse_ts(time), src, dst, "USDT", 1.0)
                for time, src, dst in records
            ],
        )
    )


def test_late_transfer_merges_sessions_across_midnight(feed, warehouse):
    for times in (["2024-01-01 23:40", "2024-01-02 00:40"], ["2024-01-02 00:10"]):
        deliver_transfers(feed, *[(time, "0xA", "0xb") for time in times])
        transfers.track_sessions(feed.stream(), warehouse).awaitTermination()
    sessions = transfers.get_sessions_table(warehouse).read().drop("end_day")
    assert rows(sessions) == [
        ("0xa", parse_ts("2024-01-01 23:40"), parse_ts("2024-01-02 00:40"), 3, 3.0)
    ]


def test_late_transfer_rewrites_only_its_day_partition(feed, warehouse):
    table = transfers.get_sessions_table(warehouse)
    deliver_transfers(
        feed, *[(f"2024-01-{day} 12:00", "0xa", "0xb") for day in range(10, 15)]
    )
    transfers.track_sessions(feed.stream(), warehouse).awaitTermination()
    files_before = list_data_files(table.path)
    deliver_transfers(
        feed, ("2024-01-11 08:00", "0xnew", "0xb"), ("2024-01-11 12:10", "0xa", "0xb")
    )
    transfers.track_sessions(feed.stream(), warehouse).awaitTermination()
    assert {
        file.parent.name for file in files_before ^ list_data_files(table.path)
    } == {"end_day=2024-01-11"}
    assert table.read().count() == 6


def test_labels_are_read_once_across_micro_batches(feed, warehouse):
    labels = warehouse.table("labels", SCHEMAS["address_labels"])
    labels.write(frame(feed.spark, "address_labels", [("0xB", "shop")]))
    deliver_transfers(feed, ("2024-01-01 10:00", "0xa", "0xb"))
    query = transfers.label_transfer_stream(
        feed.stream(), labels.read(), warehouse, StreamOptions(every="100 milliseconds")
    )
    try:
        labels.write(frame(feed.spark, "address_labels", []), "replace")
        deliver_transfers(feed, ("2024-01-01 11:00", "0xa", "0xb"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        rows(transfers.get_live_flows_table(warehouse).read(), "to_entity")
        == [("shop",)] * 2
    )


def test_unmatched_payments_are_filtered_before_pair_join(feed, warehouse, monkeypatch):
    original_pair_join = transfers.pair_join
    input_counts = []

    def spy_pair_join(left, right, keys):
        input_counts.append((left.count(), right.count()))
        return original_pair_join(left, right, keys)

    monkeypatch.setattr(transfers, "pair_join", spy_pair_join)
    unmatched = [
        (f"2024-01-01 10:{minute}", f"payer {minute}", f"payee {minute}")
        for minute in range(10, 50)
    ]
    deliver_transfers(
        feed,
        ("2024-01-01 10:55", "0xaa", "0xbb"),
        ("2024-01-01 11:05", "0xBB", "0xcc"),
        *unmatched,
    )
    transfers.alert_pass_through(feed.stream(), warehouse).awaitTermination()
    assert rows(
        transfers.get_pass_through_table(warehouse).read(), "address", "delay_seconds"
    ) == [("0xbb", 600)]
    assert input_counts == [(4, 1)]


def test_batch_is_matched_from_payments_table_without_staging_a_copy(
    feed, warehouse, monkeypatch
):
    original_init, scan_counts = Staged.__init__, []

    def spy_init(self, df, *args):
        scan_counts.append(get_physical_plan(df).count("FileScan"))
        original_init(self, df, *args)

    monkeypatch.setattr(Staged, "__init__", spy_init)
    for transfer in [
        ("2024-01-01 11:00", "0xb", "0xc"),
        ("2024-01-01 10:00", "0xa", "0xb"),
    ]:
        deliver_transfers(feed, transfer)
        transfers.alert_pass_through(feed.stream(), warehouse).awaitTermination()
    assert rows(
        transfers.get_pass_through_table(warehouse).read(), "delay_seconds", "batch_id"
    ) == [(3600, 1)]
    # Staging a copy of the micro-batch would show up as a plan with no file scans.
    assert 0 not in scan_counts and max(scan_counts) == 2


@pytest.mark.parametrize(
    "last_written", ["pass_through_payments", "pass_through_alerts"]
)
def test_alerts_exactly_once_after_crash_with_nulls_duplicates_and_empty_batches(
    feed, warehouse, last_written
):
    def process_batch(*records):
        payments = [
            (
                tx_hash,
                0,
                time and parse_ts(f"2024-01-01 {time}"),
                src,
                dst,
                "USDT",
                amount,
            )
            for tx_hash, time, src, dst, amount in records
        ]
        feed.deliver(frame(feed.spark, "token_transfers", payments))
        transfers.alert_pass_through(feed.stream(), warehouse).awaitTermination()

    # The transfers are synthetic test data.
    incoming = [
        ("a", "10:00", None, "", 1.0),
        ("b", "10:00", "0xa", None, 1.0),
        ("c", "10:00", "0xa", "", None),
    ]
    outgoing = [
        ("d", "10:10", "", None, 1.0),
        ("e", "10:10", None, "0xc", 1.0),
        ("f", "10:10", "", "0xc", None),
    ]
    process_batch(("timeless", None, "0xa", "", 1.0))
    with crash_after_write(last_written):
        process_batch(*incoming, *outgoing, *incoming)
    process_batch(*outgoing)
    process_batch()
    assert rows(transfers.get_pass_through_table(warehouse).read()) == [
        ("", "a", 0, "d", 0, 1.0, 600, 1)
    ]


def test_watermark_evicts_state_and_accepts_rows_within_max_lateness(feed, warehouse):
    deliver_transfers(
        feed,
        ("2024-01-01 10:00", "0xold", "0xolder"),
        ("2024-01-09 10:30", "0xb", "0xc"),
    )
    options = StreamOptions(
        every="100 milliseconds", max_lateness="2 days", state_partitions=2
    )
    query = transfers.alert_pass_through(feed.stream(), warehouse, options)
    try:
        query.processAllAvailable()
        deliver_transfers(feed, ("2024-01-09 10:00", "0xa", "0xb"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(
        transfers.get_pass_through_table(warehouse).read(), "address", "delay_seconds"
    ) == [("0xb", 1800)]
    operators = [
        operator
        for progress in query.recentProgress
        for operator in progress.stateOperators
    ]
    evicting_operators = {
        operator.operatorName for operator in operators if operator.numRowsRemoved
    }
    assert (
        evicting_operators
        == {operator.operatorName for operator in operators}
        == {"dedupe"}
    )


def test_state_store_does_not_preallocate_disk_space(spark, feed, warehouse):
    local_dir = Path(
        spark._jvm.org.apache.spark.util.Utils.getLocalDir(spark._jsc.sc().conf())
    )
    existing_manifests = set(local_dir.rglob("MANIFEST-*"))
    deliver_transfers(feed, ("2024-01-01 10:00", "0xa", "0xb"))
    transfers.alert_pass_through(feed.stream(), warehouse).awaitTermination()
    assert (
        max(
            file.stat().st_blocks * 512
            for file in set(local_dir.rglob("MANIFEST-*")) - existing_manifests
        )
        < 2**20
    )
