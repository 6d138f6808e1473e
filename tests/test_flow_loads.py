"""Tests for the flow loads, with expected results computed by hand."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import (
    parse_ts,
    read_csv_lines,
    list_data_files,
    frame,
    rows,
    crash_after_write,
    crash_before_write,
    write_tables,
)
from tidepeg.plans import flows
from tidepeg.plans.flows import FlowRequest
from tidepeg.plans.revisions import (
    arrival_days_table,
    daily_transfers_table,
    load_arrivals,
)
from tidepeg.queries.flows import flow_late_backfill

REQUEST = FlowRequest(
    parse_ts("2024-01-01 00:30"), parse_ts("2024-01-02 01:30"), " new year "
)
HEADER = "date,tx_hash,from_address,from_entity,to_address,to_entity,usdt_amount"
FIRST_DAY = date(2024, 1, 1)
SECOND_DAY = date(2024, 1, 2)


@pytest.fixture
def chain(spark):
    transfers = [
        ("t4", 0, parse_ts("2024-01-02 01:30"), None, "0xaa", "USDT", None),
        ("t2", 0, parse_ts("2024-01-01 01:30"), "0xcc", "0xaa", "USDT", 0.0),
        ("t1", 0, parse_ts("2024-01-01 00:30"), "0xAA", "0xcc", "USDT", 1.5),
        ("t3", 0, parse_ts("2024-01-02 00:30"), "0xcc", "0xBb", "USDT", 3.0),
        ("t5", 0, parse_ts("2024-01-01 02:00"), "0xaa", "0xbb", "usdt", 5.0),
        ("t6", 0, parse_ts("2024-01-02 01:30:01"), "0xaa", "0xbb", "USDT", 6.0),
    ]
    labels = [
        ("0xaa", 'al "pha", ltd'),
        ("0xbb", "beta"),
        ("0xBB", "beta"),
        (None, "nobody"),
    ]
    return frame(spark, "token_transfers", transfers), frame(
        spark, "address_labels", labels
    )


def read_exported_lines(warehouse, partition_glob="**"):
    return read_csv_lines(
        warehouse.export_folder(flows.FLOW_EXPORT), partition_glob, HEADER
    )


def test_period_is_exported_in_time_order_and_stored(chain, warehouse):
    assert flows.load_flow_period(*chain, warehouse, REQUEST) == 5
    assert read_exported_lines(warehouse, "tag=new_year/*/*") == [
        '2024-01-01 00:30:00,t1,0xAA,"al ""pha"", ltd",0xcc,,1.5',
        '2024-01-01 01:30:00,t2,0xcc,,0xaa,"al ""pha"", ltd",0.0',
        "2024-01-02 00:30:00,t3,0xcc,,0xBb,beta,3.0",
        "2024-01-02 00:30:00,t3,0xcc,,0xBb,beta,3.0",
        '2024-01-02 01:30:00,t4,,,0xaa,"al ""pha"", ltd",',
    ]
    stored = rows(
        flows.read_flows(warehouse), "date_utc", "from_address", "usdt_amount", "label"
    )
    assert len(stored) == 5 and stored[-1] == (
        "2024-01-02 01:30:00",
        None,
        None,
        "new_year",
    )


def test_skips_table_write_when_upload_is_disabled(chain, warehouse):
    flows.load_flow_period(*chain, warehouse, replace(REQUEST, upload=False))
    assert (
        len(read_exported_lines(warehouse)) == 5
        and flows.read_flows(warehouse).isEmpty()
    )


def test_empty_period_exports_header_only(chain, warehouse):
    assert (
        flows.load_flow_period(
            *chain, warehouse, replace(REQUEST, end=parse_ts("2023-01-01"))
        )
        == 0
    )
    assert [
        file.read_text()
        for file in list_data_files(warehouse.export_folder(flows.FLOW_EXPORT))
    ] == [f"{HEADER}\n"]


def test_daily_load_resumes_without_duplicating_chunks(chain, warehouse):
    with crash_after_write("usdt_flows"):
        flows.load_flow_days(*chain, warehouse, REQUEST, chunks_per_job=1)
    with crash_before_write("usdt_flows"):
        flows.load_flow_days(*chain, warehouse, REQUEST)
    assert flows.load_flow_days(*chain, warehouse, REQUEST) == {SECOND_DAY: 3}
    assert flows.load_flow_days(*chain, warehouse, REQUEST) == {}
    assert (
        flows.read_flows(warehouse).count() == len(read_exported_lines(warehouse)) == 5
    )


def test_full_period_and_daily_loads_are_stored_separately(chain, warehouse):
    flows.load_flow_period(*chain, warehouse, REQUEST)
    assert flows.load_flow_days(*chain, warehouse, REQUEST, chunks_per_job=1) == {
        FIRST_DAY: 2,
        SECOND_DAY: 3,
    }
    assert (
        flows.read_flows(warehouse).count() == len(read_exported_lines(warehouse)) == 10
    )


def test_reprocessing_overwrites_only_requested_chunk(chain, warehouse):
    flows.load_flow_days(*chain, warehouse, REQUEST)
    old_files = list_data_files(warehouse.root)
    assert len(old_files) == len({file.parent for file in old_files}) == 4
    assert flows.load_flow_days(*chain, warehouse, REQUEST, redo=[SECOND_DAY]) == {
        SECOND_DAY: 3
    }
    assert old_files & list_data_files(warehouse.root) == {
        file for file in old_files if file.parent.name.endswith("01-01")
    }
    assert (
        flows.read_flows(warehouse).count() == len(read_exported_lines(warehouse)) == 5
    )


def test_batch_report_matches_written_output(spark, chain, warehouse):
    period = ("2024-01-01 00:30", "2024-01-02 01:30")
    raw_requests = [
        (1, *period, "same", None, "y", "Y "),
        (2, *period, "same", " review ", "n", "y"),
        (3, *period, "../up", "review", "yes", "n"),
        (4, period[0], "tomorrow", None, "", "n", "y"),
        (5, *reversed(period), "backwards", "", "n", "y"),
        (6, period[0], period[0], "no chunk", "", "y", "y"),
    ]
    assert rows(
        flows.run_flow_requests(
            frame(spark, "flow_requests", raw_requests), *chain, warehouse
        )
    ) == [
        (1, True, "same", "usdt_to_binance", 5, 2, 5),
        (2, True, "same", "review", 5, 1, 5),
        (3, True, "../up", "review", 5, 1, 0),
        (4, False, "", "usdt_to_binance", 0, 0, 0),
        (5, True, "backwards", "usdt_to_binance", 0, 1, 0),
        (6, True, "no_chunk", "usdt_to_binance", 0, 0, 0),
    ]
    assert (
        flows.read_flows(warehouse).count()
        == flows.read_flows(warehouse, "review").count()
        == 5
    )
    assert len(read_exported_lines(warehouse)) == 15
    assert (
        len(
            {
                file.parent
                for file in list_data_files(warehouse.export_folder(flows.FLOW_EXPORT))
            }
        )
        == 5
    )


def test_late_arriving_rows_are_backfilled_exactly_once(spark, warehouse):
    def make_transfer(tx_hash, event_time, inserted_at):
        return (
            tx_hash,
            0,
            parse_ts(event_time),
            "0xa",
            "0xb",
            "USDT",
            2.0,
            parse_ts(inserted_at),
        )

    on_time = [
        make_transfer("t1", "2024-01-01", "2024-01-01"),
        make_transfer("t2", "2024-01-02", "2024-01-02"),
    ]
    late = [
        make_transfer("t3", "2024-01-01", "2024-01-02"),
        make_transfer("t4", "2024-01-01", "2024-01-09"),
    ]
    all_transfers_df = frame(spark, "token_transfers", on_time + late * 2)
    table = daily_transfers_table(warehouse)
    assert load_arrivals(frame(spark, "token_transfers", on_time), warehouse) == 2
    old_files = list_data_files(table.path)
    with crash_before_write("daily_transfers_marks"):
        load_arrivals(all_transfers_df, warehouse)
    assert [load_arrivals(all_transfers_df, warehouse) for _ in range(2)] == [2, 0]
    assert table.read().count() == 4 and old_files < list_data_files(table.path)
    assert rows(arrival_days_table(warehouse).read()) == [
        (1, FIRST_DAY, 1, 1, 2.0, False),
        (1, SECOND_DAY, 1, 1, 2.0, False),
        (2, FIRST_DAY, 2, 3, 6.0, True),
    ]


@pytest.mark.parametrize(
    ("months", "runs"), [((2, 3), [(2,), (3,)]), ((1, 3), [(1,), (3,)])]
)
def test_empty_run_does_not_shift_run_numbers(spark, tmp_path, months, runs):
    arrivals = [
        (
            "t",
            month,
            parse_ts("2024-01-01"),
            "0xa",
            "0xb",
            "USDT",
            2.0,
            parse_ts(f"2024-0{month}-05"),
        )
        for month in months
    ]
    assert (
        rows(
            flow_late_backfill(
                spark, write_tables(tmp_path, {"token_transfers": arrivals})
            ),
            "run_no",
        )
        == runs
    )
