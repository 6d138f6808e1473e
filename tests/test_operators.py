"""Test the general-purpose operators against nested-loop reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import parse_ts, frame, rows, fetch_sql_rows
from tidepeg.operators.asof import asof_join
from tidepeg.operators.joins import lookup_join, period_join
from tidepeg.operators.series import forward_fill
from tidepeg.queries.flows import transfers_in_time_order
from tidepeg.queries.rates import (
    CLEAN_FILL_ALL_SERIES_SQL,
    chained_spreads,
    clean_fill_all_series,
)

KEYS = st.sampled_from(["a", "a", "b", None])
TIMES = st.builds(
    lambda days, micros: parse_ts("1969-12-30")
    + timedelta(days=days, microseconds=micros),
    st.integers(0, 5),
    st.integers(-1, 1),
)
fast_hypothesis_settings = settings(max_examples=8, deadline=None, database=None)


@fast_hypothesis_settings
@given(
    st.lists(st.tuples(KEYS, TIMES), min_size=15),
    st.lists(st.tuples(KEYS, TIMES, st.integers(0, 3)), min_size=6),
    st.sampled_from(["at_or_before", "after"]),
)
def test_asof_join(spark, left, right, match):
    def find_nearest_match(key, ts):
        candidates = [
            row[1:]
            for row in right
            if key and row[0] == key and (row[1] > ts) == (match == "after")
        ]
        return min(
            candidates, key=lambda row: (abs(row[0] - ts), row[1]), default=(None, None)
        )

    input_dfs = frame(spark, "key string, asked timestamp", left), frame(
        spark, "key string, known timestamp, x int", right
    )
    joined_df = asof_join(*input_dfs, ["key"], "asked", "known", match)
    assert Counter(rows(joined_df)) == Counter(
        (*row, *find_nearest_match(*row)) for row in left
    )


@fast_hypothesis_settings
@given(
    st.lists(st.tuples(KEYS, TIMES), min_size=15),
    st.lists(st.tuples(KEYS, TIMES, TIMES), min_size=6),
)
def test_period_join(spark, facts, periods):
    periods_df = frame(spark, "key string, a timestamp, b timestamp", periods)
    facts_df = frame(spark, "key string, t timestamp", facts)
    joined_df = period_join(facts_df, periods_df, col("t"), col("a"), col("b"), ["key"])
    expected = [
        (key, t, a, b)
        for key, t in facts
        for period_key, a, b in periods
        if key and key == period_key and a <= t <= b
    ]
    assert Counter(rows(joined_df)) == Counter(expected)


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        lookup_join(
            frame(spark, "key int", [(1,)]), frame(spark, "key bigint", [(1,)]), ["key"]
        )


def test_transfers_are_numbered_in_time_order(spark, tables):
    numbered_df = transfers_in_time_order(spark, tables)
    expected = fetch_sql_rows(
        tables,
        "SELECT block_timestamp, tx_hash, from_address, to_address, amount FROM token_transfers WHERE symbol = 'USDT'",
    )
    assert rows(numbered_df.drop("position")) == expected
    assert rows(numbered_df, "position", "date") == [
        (position, row[0]) for position, row in enumerate(expected, start=1)
    ]


def test_forward_fill_is_idempotent(spark, tables):
    filled_df = clean_fill_all_series(spark, tables).drop("filled")
    assert rows(forward_fill(filled_df)) == [(*row, False) for row in rows(filled_df)]


def test_chained_spreads_match_sequential_evaluation(spark, tables):
    series_by_id = defaultdict(lambda: (0, {}))
    for series_id, day, value, _ in fetch_sql_rows(tables, CLEAN_FILL_ALL_SERIES_SQL):
        series_by_id[series_id][1].update({} if value is None else {day: value})
    expected = []
    for pair_id, long_id, short_id in fetch_sql_rows(tables, "FROM spread_pairs"):
        if long_id in series_by_id and short_id in series_by_id:
            (long_depth, long_leg), (short_depth, short_leg) = (
                series_by_id[long_id],
                series_by_id[short_id],
            )
            spread_id, depth = (
                f"{long_id}_{short_id}_spread",
                max(long_depth, short_depth) + 1,
            )
            series_by_id[spread_id] = depth, {
                day: long_leg[day] - short_leg[day]
                for day in long_leg
                if day in short_leg
            }
            expected += [
                (pair_id, spread_id, depth, day, pytest.approx(x, abs=1e-9))
                for day, x in series_by_id[spread_id][1].items()
            ]
    assert rows(chained_spreads(spark, tables)) == expected
