"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, floor, lit, timestamp_seconds, when

from tests.support import frame, rows, fetch_sql_rows
from tidepeg.analytics import sketches
from tidepeg.queries import sketches as queries
from tidepeg.queries.fragments import (
    COIN_PAYMENTS_CTE,
    LABELLED_PAYMENTS_CTE,
    USDT_PAYMENTS_CTE,
)


def test_active_addresses(spark, tables):
    exact = fetch_sql_rows(
        tables,
        f"""WITH {COIN_PAYMENTS_CTE}, sides AS (SELECT *, unnest([from_address, to_address]) AS address FROM paid)
        SELECT symbol, period, count(DISTINCT address)
        FROM (SELECT *, unnest([day::VARCHAR, strftime(day, '%Y-%m'), 'all']) AS period FROM sides)
        WHERE address IS NOT NULL GROUP BY ALL""",
    )
    estimates = rows(queries.approx_active_addresses(spark, tables))
    assert estimates == [
        (*key, pytest.approx(count, rel=0.03, abs=1)) for *key, count in exact
    ]


def test_size_quantiles(spark, tables):
    exact = fetch_sql_rows(
        tables,
        f"""WITH {USDT_PAYMENTS_CTE}, {LABELLED_PAYMENTS_CTE}
        SELECT coalesce(to_entity, 'unlabelled'), date_trunc('month', day)::DATE, list(amount ORDER BY amount)
        FROM named GROUP BY ALL""",
    )
    estimates = rows(queries.approx_transfer_size_quantiles(spark, tables))
    for (entity, month, count, *sizes), (*key, amounts) in zip(
        estimates, exact, strict=True
    ):
        assert [entity, month, count] == [*key, len(amounts)] and sizes == sorted(sizes)
        for size, quantile in zip(sizes, (0.5, 0.9, 0.99), strict=True):
            ranks = range(
                bisect_left(amounts, size) + 1, bisect_right(amounts, size) + 1
            )
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_heavy_receivers(spark, tables):
    counts_sql = "SELECT lower(to_address), count(*) FROM token_transfers WHERE to_address IS NOT NULL GROUP BY 1"
    exact = dict(fetch_sql_rows(tables, counts_sql))
    estimates = dict(rows(queries.approx_heavy_receivers(spark, tables)))
    total = sum(exact.values())
    assert {
        address for address, count in exact.items() if count >= 0.005 * total
    } <= set(estimates)
    for address, estimate in estimates.items():
        assert (
            exact[address] >= 0.0025 * total
            and abs(estimate - exact[address]) <= 0.0005 * total
        )


def test_exchange_user_overlap(spark, tables):
    users_by_exchange = fetch_sql_rows(
        tables,
        f"""WITH {USDT_PAYMENTS_CTE}
        SELECT exchange, list(DISTINCT from_address) FROM paid
        JOIN (SELECT lower(address) AS to_address, min(label) AS exchange FROM address_labels
              WHERE label_type = 'cex' GROUP BY 1) USING (to_address)
        WHERE from_address IS NOT NULL AND exchange IS NOT NULL GROUP BY 1""",
    )
    expected = []
    for (exchange_a, users_a), (exchange_b, users_b) in combinations(
        users_by_exchange, 2
    ):
        intersection_size, union_size = len(set(users_a) & set(users_b)), len(
            {*users_a, *users_b}
        )
        expected.append(
            (
                exchange_a,
                exchange_b,
                *(
                    pytest.approx(n, abs=0.03 * union_size)
                    for n in (intersection_size, union_size)
                ),
            )
        )
    assert rows(queries.approx_exchange_user_overlap(spark, tables)) == expected


def test_error_bounds_hold_at_high_cardinality(spark):
    row_id = col("id")
    receiver = (
        when(row_id % 3 == 0, "0xa")
        .when(row_id % 3 == 1, "0xb")
        .when(row_id % 150 == 2, "0xc")
    )
    transfers = spark.range(600_000, numPartitions=12).select(
        lit("USDT").alias("symbol"),
        lit(1.0).alias("amount"),
        timestamp_seconds(lit(0)).alias("block_timestamp"),
        concat(lit("s"), floor(row_id / 2)).alias("from_address"),
        receiver.otherwise(concat(lit("r"), row_id)).alias("to_address"),
    )
    labels = frame(
        spark,
        "address_labels",
        [("0xA", "alpha", None, "cex"), ("0xB", "beta", None, "cex")],
    )

    heavy_hitters = {"0xa": 200_000, "0xb": 200_000, "0xc": 4_000}
    assert dict(rows(sketches.find_frequent_receivers(transfers))) == pytest.approx(
        heavy_hitters, abs=300
    )
    assert (
        rows(sketches.estimate_active_addresses(transfers), "addresses")
        == [(pytest.approx(496_003, rel=0.03),)] * 3
    )
    expected_overlap = (
        "alpha",
        "beta",
        pytest.approx(100_000, abs=9_000),
        pytest.approx(300_000, abs=9_000),
    )
    assert rows(sketches.estimate_exchange_user_overlap(transfers, labels)) == [
        expected_overlap
    ]
