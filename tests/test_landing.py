"""Tests for quarantine handling in the ingestion jobs. The malformed responses are synthetic test data."""

import json
from datetime import date

import pytest

from tests.support import parse_ts, list_data_files, frame, rows
from tidepeg.cli import main
from tidepeg.operators.series import create_series_ids_df
from tidepeg.plans import landing
from tidepeg.plans.rate_refresh import refresh_rates, seed_rate_history
from tidepeg.sinks.audit import get_audit_table


def files(spark, kind, *bodies):
    return frame(
        spark,
        "landed_files",
        [
            (file_id, kind, parse_ts("2024-04-01"), body)
            for file_id, body in enumerate(bodies)
        ],
    )


def read_quarantine(warehouse):
    return (
        rows(landing.quarantined_files_table(warehouse).read(), "file_id", "reason"),
        rows(
            landing.quarantined_records_table(warehouse).read(),
            "file_id",
            "position",
            "reason",
            "record",
        ),
    )


def test_ingest_observations(spark, warehouse):
    valid_body = '{"series_id":"A","observations":[{"date":"2024-02-30","value":"1"},{"date":"2024-03-01","value":"."}]}'
    no_values_body = '{"series_id":"A","observations":[{"date":"2024-03-01"}]}'
    bodies = (
        valid_body,
        None,
        valid_body[:-1],
        f"{valid_body} and more",
        "<html></html>",
        '{"error":429}',
        no_values_body,
    )
    stored_df = landing.ingest_observations(
        files(spark, "observations", *bodies), warehouse
    )
    assert rows(stored_df, "file_id", "position", "value") == [(0, 2, None)]
    assert read_quarantine(warehouse) == (
        [
            (1, "empty_body"),
            *[(n, "malformed_json") for n in (2, 3, 4)],
            (5, "missing_series_id"),
            (6, "no_values"),
        ],
        [(0, 1, "bad_date", '{"date":"2024-02-30","value":"1"}')],
    )


def test_ingest_markets(spark, warehouse):
    bodies = (
        '{"exchange":"x","markets":{"A/B":{}}}',
        '{"exchange":"x","markets":{}}',
        r'{"exchange":"y","markets":{"币\/B":{},"币/B":{"spot":true}}}',
        '{"exchange":"y","markets":null}',
    )
    stored_df = landing.ingest_markets(files(spark, "markets", *bodies), warehouse)
    assert rows(stored_df, "exchange", "symbol") == [("y", "币/B")]
    assert read_quarantine(warehouse) == ([(3, "missing_markets")], [])


def test_ingest_trades(spark, warehouse):
    template = '{"exchange":"x","symbol":"A/B","trades":[%s]}'
    bodies = (
        template % '{"id":"1","timestamp":0,"price":2},{"timestamp":0},{"id":"2"}',
        template % '{"id":"1","timestamp":0}',
    )
    stored_df = landing.ingest_trades(files(spark, "trades", *bodies), warehouse)
    assert rows(stored_df, "id", "price", "copies") == [("1", None, 2)]
    rejected = [
        (0, 2, "missing_id", '{"timestamp":0}'),
        (0, 3, "missing_time", '{"id":"2"}'),
    ]
    assert read_quarantine(warehouse) == ([], rejected)


def test_ingest_candles(spark, warehouse):
    body = '{"exchange":"x","symbol":"A/B","ohlcv":[[0,1,2,3,4,5,6],[],[0,7]]}'
    stored_df = landing.ingest_candles(files(spark, "ohlcv", body), warehouse)
    assert rows(stored_df, "date", "open", "volume") == [
        (parse_ts("1970-01-01"), 7, None)
    ]
    assert read_quarantine(warehouse) == ([], [(0, 2, "missing_time", "[]")])


def test_ingest_flows(spark, warehouse):
    body = '{"tag":" a b","records":[{"date":"2024-04-01T02:00:00+02:00","usdt_amount":"1,250.00","__row_index":0}]}'
    stored_df = landing.ingest_flows(
        files(spark, "flows", body, '{"tag":"x"}'), warehouse, table="extracts"
    )
    assert rows(stored_df, "date_utc", "tx_hash", "usdt_amount", "label") == [
        ("2024-04-01 00:00:00", None, None, "a_b")
    ]
    assert read_quarantine(warehouse) == ([(1, "missing_records")], [])


def test_ingest_candle_csv(spark, warehouse):
    bodies = (
        "close,timestamp,date\n1.5,0,n/a\n\n2,0\n",
        "open,Date_UTC_Time\n1,2024-04-01 00:00:00",
    )
    stored_df = landing.ingest_candle_csv(
        files(spark, "candle_csv", *bodies), warehouse
    )
    assert rows(stored_df, "line_no", "date", "open", "close") == [(2, None, None, 1.5)]
    assert read_quarantine(warehouse) == (
        [(1, "no_time_column")],
        [(0, 4, "wrong_width", '["2","0"]')],
    )


@pytest.mark.parametrize(
    ("kind", "body"),
    [
        (
            "observations",
            '{"series_id":"A","observations":[{"date":"2024-03-01","value":"1"}]}',
        ),
        ("flows", '{"tag":"same","records":[{"tx_hash":"t"}]}'),
        ("candle_csv", "timestamp,close\n0,1"),
    ],
)
def test_ingestion_is_incremental_and_idempotent(spark, tmp_path, capsys, kind, body):
    for day, expected_count in (("monday", 1), ("tuesday", 2), ("monday", 2)):
        (tmp_path / day / kind).mkdir(parents=True, exist_ok=True)
        (tmp_path / day / kind / "file").write_text(body)
        main(
            [
                "--inputs",
                "",
                "--warehouse",
                str(tmp_path / "out"),
                "ingest",
                kind,
                "--folder",
                str(tmp_path / day),
            ]
        )
        assert f"{expected_count} rows stored" in capsys.readouterr().out


def test_widening_filters_inserts_only_missing_observations(spark, warehouse):
    template = '{"series_id":"%s","observations":[{"date":"2024-01-01","value":"1"},{"date":"2024-02-01","value":"2"}]}'
    responses_df = files(spark, "observations", template % "A", template % "B")
    assert rows(
        landing.ingest_observations(responses_df, warehouse, ["B"], date(2024, 2, 1)),
        "series_id",
    ) == [("B",)]
    assert landing.ingest_observations(responses_df, warehouse).count() == 4


def test_corrected_file_is_removed_from_quarantine(spark, warehouse):
    landing.ingest_candle_csv(
        files(spark, "candle_csv", "", "timestamp,close\n0", ""), warehouse
    )
    stored_df = landing.ingest_candle_csv(
        files(spark, "candle_csv", *["timestamp,close\n0,1"] * 2), warehouse
    )
    assert rows(stored_df, "file_id") == [(0,), (1,)]
    assert read_quarantine(warehouse) == ([(2, "empty_body")], [])


def test_refresh_rates_writes_report_and_audit_log_and_is_idempotent(spark, warehouse):
    seed_rows = [
        ("A", f"2024-01-0{day}", "1", parse_ts("2024-05-01")) for day in (1, 2, 3)
    ]
    seed_rate_history(frame(spark, "rate_observations", seed_rows), warehouse, "mine")
    records = [
        {"date": f"2024-01-0{day}", "value": value}
        for day, value in enumerate([".", "1.0", "2", "3", "4"], 1)
    ]
    bodies = [
        json.dumps({"series_id": series_id, "observations": records})
        for series_id in ("A", "unchosen")
    ]
    args = (
        files(spark, "observations", *bodies, "{"),
        warehouse,
        create_series_ids_df(spark, ["A", "silent"]),
    )
    first_result = rows(
        refresh_rates(*args, end=date(2024, 1, 4), table="mine"),
        "action",
        "value",
        "old_value",
    )
    assert first_result == [
        ("confirmed", 1, 1),
        ("inserted", 3, None),
        ("kept", 1, 1),
        ("revised", 2, 1),
    ]
    old_files = list_data_files(f"{warehouse.root}/mine")
    assert rows(refresh_rates(*args, end=date(2024, 1, 4), table="mine"), "action") == [
        ("confirmed",)
    ] * 3 + [("kept",)]
    assert list_data_files(f"{warehouse.root}/mine") == old_files
    assert rows(warehouse.read_report("series_without_records/mine")) == [("silent",)]
    assert rows(
        get_audit_table(warehouse).read(), "run_no", "table_name", "row_count"
    ) == [(1, "mine", 2), (2, "mine", 0)]
    assert read_quarantine(warehouse) == ([(2, "malformed_json")], [])
