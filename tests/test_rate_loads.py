"""Test the rate loads against hand-computed expected results."""

from dataclasses import replace
from datetime import date

import pytest

from tests.support import parse_ts, list_data_files, frame, rows, write_tables
from tidepeg.plans.revisions import RATE_PARTITIONS, revised_rates_table, upsert_rates
from tidepeg.plans.spreads import compute_direct_spreads, compute_nested_spreads
from tidepeg.plans.yields import PanelLayout, load_yields, yields_table
from tidepeg.queries.rate_loads import yield_load_audit
from tidepeg.sinks.audit import get_audit_table
from tidepeg.sinks.table import WriteRefused

FETCHED_OBSERVATIONS = {
    "DGS10": {
        "01-01": ".",
        "01-02": "4.00",
        "01-03": ".",
        "01-04": "4.25",
        "02-01": "3.75",
        "02-30": "9",
    },
    "DGS2": {"01-02": "4.50", "01-03": "n/a", "01-05": "4.75"},
    "FEDFUNDS": {"01-01": "5.25", "02-01": "5.25"},
    "SILENT": {"01-20": None},
}


def day(month_day):
    return date.fromisoformat(f"2024-{month_day}")


@pytest.fixture
def observations(spark):
    records = [
        (series_id, f"2024-{month_day}", value)
        for series_id, values in FETCHED_OBSERVATIONS.items()
        for month_day, value in values.items()
    ]
    return frame(spark, "rate_observations", records)


def test_series_are_forward_filled_before_alignment(observations, warehouse):
    result = load_yields(observations, warehouse, day("03-01"))
    assert (result.audit.row_count, result.missing_series, result.bad_date_rows) == (
        6,
        (),
        1,
    )
    assert rows(yields_table(warehouse).read().drop("load_start")) == [
        (day("01-01"), None, None, 5.25, None, None),
        (day("01-02"), 4.00, 4.50, None, -0.5, None),
        (day("01-03"), 4.00, 4.50, None, -0.5, None),
        (day("01-04"), 4.25, None, None, None, None),
        (day("01-05"), None, 4.75, None, None, None),
        (day("02-01"), 3.75, None, 5.25, None, -1.5),
    ]


def test_incremental_load_does_not_forward_fill_from_stored_rows(
    observations, warehouse
):
    load_yields(observations, warehouse, day("01-02"))
    assert load_yields(observations, warehouse, day("01-03")).missing_series == (
        "FEDFUNDS",
    )
    assert rows(yields_table(warehouse).read(), "date", "dgs10", "dgs2")[-1] == (
        day("01-03"),
        None,
        None,
    )


def test_custom_layout_with_nested_and_unresolvable_spreads(observations, warehouse):
    spreads = (
        ("DGS10", "DGS2"),
        ("DGS10_DGS2_spread", "DGS2"),
        ("DGS10", "SILENT"),
        ("DGS10", "UNLISTED"),
    )
    layout = PanelLayout(("DGS10", "DGS2", "SILENT"), spreads)
    assert load_yields(
        observations, warehouse, day("01-31"), layout
    ).missing_series == ("SILENT",)
    stored_rows = rows(yields_table(warehouse, layout).read().drop("load_start"))
    assert stored_rows[1] == (day("01-02"), 4.0, 4.5, None, -0.5, -5.0, None, None)
    assert stored_rows[-1][0] == day("01-05")


def test_every_run_is_audited_and_failed_range_is_retried(observations, warehouse):
    load_yields(observations, warehouse, day("01-03"))
    load_yields(observations, warehouse, day("01-03"))
    with pytest.raises(WriteRefused):
        load_yields(
            observations,
            warehouse,
            day("03-01"),
            target=replace(yields_table(warehouse), read_only=True),
        )
    load_yields(observations, warehouse, day("03-01"))
    audit_df = get_audit_table(warehouse).read()
    assert rows(
        audit_df,
        "run_no",
        "start_date",
        "end_date",
        "row_count",
        "status",
        "error_message",
    ) == [
        (1, "1968-01-01", "2024-01-03", 3, "success", None),
        (2, "2024-01-04", "2024-01-03", 0, "skipped", None),
        (
            3,
            "2024-01-04",
            "2024-03-01",
            0,
            "failed",
            "WriteRefused: Table daily_treasury_yields is read-only.",
        ),
        (4, "2024-01-04", "2024-03-01", 3, "success", None),
    ]
    assert [run_no for _, run_no in rows(audit_df, "load_time", "run_no")] == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1)])
def test_revisions_merge_in_any_order(spark, warehouse, order):
    early_ts = parse_ts("2024-01-03")
    late_ts = parse_ts("2024-02-01")
    batches = [
        [
            ("A", "2023-12-31", "1", early_ts),
            ("A", "2024-01-02", "9", early_ts),
            ("A", "2024-01-03", "3", early_ts),
        ],
        [
            ("A", "2024-01-02", "2", late_ts),
            ("A", "2024-01-02", ".", late_ts),
            ("A", "2024-01-03", ".", late_ts),
        ],
    ]
    batches[1].append(("A", "?", "", late_ts))
    for batch_index in order:
        upsert_rates(frame(spark, "rate_observations", batches[batch_index]), warehouse)
    assert rows(
        revised_rates_table(warehouse).read().drop("series_id", *RATE_PARTITIONS)
    ) == [
        (date(2023, 12, 31), 1.0, early_ts, early_ts),
        (day("01-02"), 2.0, early_ts, late_ts),
        (day("01-03"), None, early_ts, late_ts),
    ]
    assert rows(get_audit_table(warehouse).read(), "row_count") == [(3,)] * len(order)
    assert rows(warehouse.read_report("bad_dates/revised_rates"), "date") == [("?",)]


def test_single_revision_rewrites_only_affected_partition(spark, warehouse):
    records = [
        (f"S{n}", f"2024-0{month}-01", "1", parse_ts("2024-05-01"))
        for n in range(20)
        for month in (1, 2, 3)
    ]
    table = revised_rates_table(warehouse)
    upsert_rates(frame(spark, "rate_observations", records), warehouse)
    files_before = list_data_files(table.path)
    upsert_rates(
        frame(
            spark,
            "rate_observations",
            [("S1", "2024-02-01", "2", parse_ts("2024-06-01"))],
        ),
        warehouse,
    )
    (rewritten_file,) = list_data_files(table.path) - files_before
    assert (
        spark.read.parquet(str(rewritten_file)).count() <= 5
        and table.read().count() == 60
    )


def test_audit_records_successful_skipped_empty_and_failed_loads(spark, tmp_path):
    records = [
        ("DGS10", date_str, "4")
        for date_str in ("2024-01-11", "2024-01-12", "2024-01-16")
    ]
    audit_df = yield_load_audit(
        spark, write_tables(tmp_path, {"rate_observations": records})
    )
    assert rows(
        audit_df, "run_no", "start_date", "end_date", "row_count", "status"
    ) == [
        (1, "1968-01-01", "2024-01-12", 2, "success"),
        (2, "2024-01-13", "2024-01-12", 0, "skipped"),
        (3, "2024-01-13", "2024-01-14", 0, "success"),
        (4, "2024-01-13", "2025-04-08", 0, "failed"),
        (5, "2024-01-13", "2025-04-08", 1, "success"),
    ]
    assert rows(audit_df.dropna(subset="error_message"), "run_no", "table_name") == [
        (4, "daily_treasury_yields")
    ]


@pytest.mark.parametrize(
    ("compute", "skipped"),
    [(compute_direct_spreads, [2, 3, 4]), (compute_nested_spreads, [3, 4])],
)
def test_skipped_pairs_are_reported(spark, observations, warehouse, compute, skipped):
    pairs = [
        (1, "DGS10", "DGS2"),
        (2, "DGS10_DGS2_spread", "DGS2"),
        (3, "DGS10", "SILENT"),
        (4, None, "DGS2"),
    ]
    spreads_df = compute(observations, frame(spark, "spread_pairs", pairs), warehouse)
    assert rows(warehouse.read_report("skipped_pairs")) == [
        pair for pair in pairs if pair[0] in skipped
    ]
    assert {pair_id for (pair_id,) in rows(spreads_df, "pair_id")} == {1, 2} - set(
        skipped
    )
