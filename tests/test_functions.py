"""Edge-case tests for column expressions."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, lit

from tests.support import parse_ts, frame, rows
from tidepeg.functions.numbers import round_half_even
from tidepeg.functions.parsing import (
    parse_double,
    parse_iso_date,
    parse_iso_timestamp,
    parse_minute_timestamp,
)
from tidepeg.functions.text import (
    sanitize_folder_name,
    is_yes,
    pack_hex,
    normalize_tag,
    unpack_hex,
)
from tidepeg.functions.times import (
    HOUR,
    chunk_number,
    from_epoch_millis,
    timestamp_literal,
)


def apply_column_function(spark, function, values, dtype="string"):
    input_df = frame(spark, f"given {dtype}", [(value,) for value in values])
    return dict(rows(input_df.withColumn("result", function(col("given")))))


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {"4.25": 4.25, "-.5": -0.5, "12.": 12.0, "1e2": 100.0, " +3 ": 3.0}
    invalid = dict.fromkeys(
        [
            ".",
            "",
            "NaN",
            "Infinity",
            "1d",
            "1f",
            "4,25",
            "1e999",
            "0x1p3",
            "3\n",
            "1 2",
            "٣",
            None,
        ]
    )
    assert (
        apply_column_function(spark, parse_double, valid | invalid) == valid | invalid
    )


def test_parse_iso_date_requires_valid_date_in_exact_format(spark):
    invalid = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-09",
            "2024-02",
            "2024-02-09 ",
            "2024-02-09\n",
            "0000-01-01",
            None,
        ]
    )
    expected = {"2024-02-29": date(2024, 2, 29)} | invalid
    assert apply_column_function(spark, parse_iso_date, expected) == expected


def test_parses_timestamps(spark):
    minute_cases = {
        "2024-03-01 23:59": parse_ts("2024-03-01 23:59"),
        "2024-03-01 24:00": None,
        "2024-03-01": None,
    }
    assert (
        apply_column_function(spark, parse_minute_timestamp, minute_cases)
        == minute_cases
    )
    iso_cases = {
        "2024-04-01T01:00:00+02:00": parse_ts("2024-03-31 23:00"),
        "2024-04-01 01:00:00.25Z": parse_ts("2024-04-01 01:00:00.25"),
        "2024-04-01 01:00:00+99:00": None,
        "2024-04-01 01:00:00 CET": None,
    }
    assert apply_column_function(spark, parse_iso_timestamp, iso_cases) == iso_cases
    epoch_cases = {
        1_711_929_600_250: parse_ts("2024-04-01 00:00:00.25"),
        2**62: None,
        None: None,
    }
    assert (
        apply_column_function(spark, from_epoch_millis, epoch_cases, "bigint")
        == epoch_cases
    )


def test_normalizes_user_input(spark):
    tags = {" q1  review\t": "q1__review", " x\n": "x", " ": "", None: None}
    assert apply_column_function(spark, normalize_tag, tags) == tags
    answers = {"y": True, " Y\n": True, "yes": False, "": False, None: False}
    assert apply_column_function(spark, is_yes, answers) == answers


@settings(max_examples=10, deadline=None, database=None)
@given(st.sets(st.text(max_size=200), min_size=20))
def test_sanitized_folder_names_are_short_ascii_and_unique(spark, texts):
    names = apply_column_function(
        spark,
        sanitize_folder_name,
        texts | {"q1_review", "q1/review", "x" * 300, "x" * 301},
    )
    assert names["q1_review"] == "q1_review"
    assert len(set(names.values())) == len(names)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) <= 80
        for name in names.values()
    )


def test_rounds_half_to_even_after_scaling(spark):
    expected = {0.125: 0.12, 0.375: 0.38, 1.015: 1.01, -0.125: -0.12}
    assert (
        apply_column_function(
            spark, lambda column: round_half_even(column, 2), expected, "double"
        )
        == expected
    )


def test_only_last_chunk_is_end_inclusive(spark):
    start = timestamp_literal(parse_ts("2024-01-01 00:30"))
    end = timestamp_literal(parse_ts("2024-01-01 02:30"))
    chunks = {"00:30": 0, "01:29:59": 0, "01:30": 1, "02:30": 1}
    expected = {
        parse_ts(f"2024-01-01 {time}"): number for time, number in chunks.items()
    }
    assert (
        apply_column_function(
            spark,
            lambda time: chunk_number(time, start, end, HOUR),
            expected,
            "timestamp",
        )
        == expected
    )


def test_pack_hex_is_lossless_and_halves_hex_length(spark):
    digest = "0x" + "0f" * 32
    texts = [
        None,
        "",
        "0x",
        "0x0",
        "0x00",
        "0xAB",
        "0Xab",
        "0xab",
        "0xa\n",
        "0xzz",
        "\1",
        "\0a",
        "é",
        digest,
    ]
    input_df = frame(spark, "text string", [(text,) for text in texts])
    assert rows(input_df.select(unpack_hex(pack_hex("text")))) == rows(input_df)
    assert rows(spark.range(1).select(length(pack_hex(lit(digest))))) == [(33,)]
