"""Test the models against holdout data, NumPy reference implementations and synthetic patterns."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, substring, timestamp_millis, when

from tests.support import (
    LARGE_INPUT_CONF,
    assert_same_table,
    parse_ts,
    frame,
    rows,
    run_sql,
    fetch_sql_rows,
)
from tidepeg import Inputs
from tidepeg.functions.times import timestamp_literal
from tidepeg.models.address_types import HOLDOUT_SUFFIXES, classify_addresses
from tidepeg.models.anomalies import score_transfers
from tidepeg.models.rate_fits import TENORS, fit_mean_reversion
from tidepeg.models.regimes import detect_regimes
from tidepeg.models.training import nearest_centroid, refine_centroids
from tidepeg.models.volume_forecast import forecast_errors, forecast_volume
from tidepeg.plans.models import backtest_volume_forecast, suggest_address_types
from tidepeg.queries import models
from tidepeg.queries.fragments import (
    COIN_PAYMENTS_CTE,
    LATEST_CANDLES_CTE,
    RATE_VALUES_CTE,
    USDT_PAYMENTS_CTE,
)
from tidepeg.queries.macro import regime_exchange_flows
from tidepeg.session import SHUFFLE_PARTITIONS, override_config

ALTERNATE_PARTITION_CONF = LARGE_INPUT_CONF | {SHUFFLE_PARTITIONS: "7"}
SIDES_CTE = "sides AS (SELECT *, unnest([from_address, to_address]) AS address, unnest([true, false]) AS sent FROM paid)"


def series(spark, **histories):
    start = date(2020, 1, 1)
    records = [
        (series_id, start + timedelta(n), x)
        for series_id, values in histories.items()
        for n, x in enumerate(values)
    ]
    return frame(spark, "series_id string, date date, value double", records)


def test_classifier_covers_every_active_address(spark, tables):
    classified_df = models.address_type_classifier(spark, tables)
    expected = fetch_sql_rows(
        tables,
        f"""WITH {COIN_PAYMENTS_CTE}, {SIDES_CTE}
        SELECT s.address, min(label_type) AS known, known IS NOT NULL AND right(s.address, 1) IN ('0', '1', '2', '3')
        FROM sides s LEFT JOIN address_labels l ON lower(l.address) = s.address
        WHERE s.address IS NOT NULL GROUP BY 1""",
    )
    assert rows(classified_df.drop("predicted_type")) == expected
    training_types = {
        (known_type,)
        for _, known_type, is_holdout in expected
        if known_type and not is_holdout
    }
    assert set(rows(classified_df, "predicted_type")) <= training_types


def test_classifier_meets_holdout_recall_without_leakage_across_partitionings(
    spark, sample_tables, warehouse
):
    inputs = Inputs(spark, sample_tables)
    transfers_df = inputs["token_transfers"]
    labels_df = inputs["address_labels"]
    classified_df = suggest_address_types(transfers_df, labels_df, warehouse)
    recalls = [
        recall
        for _, count, recall in rows(warehouse.read_report("held_out_recall"))
        if count >= 5
    ]
    assert np.mean(recalls) >= 0.7

    is_holdout = substring("address", -1, 1).isin(*HOLDOUT_SUFFIXES)
    masked_df = labels_df.withColumn(
        "label_type", when(is_holdout, "secret").otherwise(col("label_type"))
    )
    with override_config(spark, ALTERNATE_PARTITION_CONF):
        rerun_df = classify_addresses(transfers_df.repartition(5), masked_df)
    assert rows(rerun_df, "address", "predicted_type") == rows(
        classified_df, "address", "predicted_type"
    )


@pytest.mark.parametrize(("labelled", "predicted"), [("0xa9", "dex"), ("0xb1", None)])
def test_classifier_handles_zero_or_one_training_class(spark, labelled, predicted):
    transfers_df = frame(
        spark,
        "token_transfers",
        [("t", 0, parse_ts("2024-01-01"), "0xA9", "0xB1", "DAI", 5.0)],
    )
    labels_df = frame(spark, "address_labels", [(labelled, None, None, "dex")])
    assert (
        rows(classify_addresses(transfers_df, labels_df), "predicted_type")
        == [(predicted,)] * 2
    )


def test_segments_are_compact_and_deterministic(spark, tables):
    segments_df = models.address_behaviour_segments(spark, tables)
    totals_sql = f"""WITH {USDT_PAYMENTS_CTE}, {SIDES_CTE}
        SELECT address, count(*) FILTER (sent) AS sent_count, count(*) FILTER (NOT sent) AS received_count,
               sum(if(sent, amount, 0)) AS sent_amount, sum(if(sent, 0, amount)) AS received_amount
        FROM sides WHERE address IS NOT NULL GROUP BY 1"""
    assert_same_table(segments_df.drop("segment"), run_sql(tables, totals_sql))
    with override_config(spark, ALTERNATE_PARTITION_CONF):
        rerun_df = models.address_behaviour_segments(spark, tables)
    assert rows(rerun_df, "address", "segment") == rows(
        segments_df, "address", "segment"
    )
    if actual := rows(segments_df):
        points = np.log1p([row[1:5] for row in actual])
        segment_ids, assignments = np.unique(
            [row[5] for row in actual], return_inverse=True
        )
        centroids = np.array(
            [points[assignments == i].mean(axis=0) for i in range(len(segment_ids))]
        )
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert set(segment_ids) <= set(range(6))
        assert (distances.argmin(axis=1) == assignments).mean() >= 0.97
        assert ((points - centroids[assignments]) ** 2).sum() <= 0.25 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


def test_initial_centroids_converge_to_cluster_means(spark):
    points_df = frame(
        spark, "x double", [(x,) for x in (0.0, 1.0, 2.0, 9.0, 10.0, 11.0)]
    )
    centroids = refine_centroids(points_df, [col("x")], [(-50.0,), (0.0,), (1.0,)])
    assert (
        rows(points_df.select(nearest_centroid([col("x")], centroids)))
        == [(0,)] * 3 + [(1,)] * 3
    )


def test_curve_factors_match_numpy_svd(spark, tables):
    curves = defaultdict(lambda: defaultdict(dict))
    for series_id, day, value in fetch_sql_rows(
        tables, f"WITH {RATE_VALUES_CTE} FROM rates"
    ):
        curves[series_id[:-3]][day][series_id[-3:]] = value
    suffixes = [f"Y{tenor:02d}" for tenor in TENORS]
    expected = []
    for curve, rates in sorted(curves.items()):
        levels = [
            [rates[day][suffix] for suffix in suffixes]
            for day in sorted(rates)
            if set(suffixes) <= set(rates[day])
        ]
        if len(levels) > 10:
            changes = np.diff(levels, axis=0)
            _, singular_values, vectors = np.linalg.svd(
                changes - changes.mean(axis=0), full_matrices=False
            )
            for factor, vector in enumerate(vectors[:3]):
                variance_ratio = pytest.approx(
                    singular_values[factor] ** 2 / (singular_values**2).sum(), abs=1e-8
                )
                loadings = vector * np.sign(vector[np.abs(vector).argmax()])
                for tenor, loading in zip(TENORS, loadings, strict=True):
                    expected.append(
                        (
                            curve,
                            factor + 1,
                            tenor,
                            pytest.approx(loading, abs=1e-8),
                            variance_ratio,
                        )
                    )
    assert rows(models.yield_curve_factors(spark, tables)) == expected


def test_mean_reversion_recovers_exact_coefficients(spark):
    decay = [2000 + 500 * 0.9**n for n in range(30)]
    series_df = series(
        spark, decay=decay, flat=[1.1] * 29 + [2.0], short=[1.0, 2.0, 4.0]
    )
    expected_fit = [
        pytest.approx(value, abs=1e-8) for value in (200, 0.9, 0, 2000 + 500 * 0.9**30)
    ]
    assert rows(fit_mean_reversion(series_df)) == [("decay", 29, *expected_fit)]


def test_forecast_covers_every_hour_with_previous_volume(spark, tables):
    forecasts_df = models.hourly_volume_forecast(spark, tables)
    expected_sql = f"""WITH {LATEST_CANDLES_CTE}
        SELECT exchange, symbol, c.date, c.volume, p.volume AS previous_volume
        FROM candles c JOIN candles p USING (exchange, symbol)
        WHERE p.timestamp = c.timestamp - 3600000 AND c.volume > 0 AND p.volume > 0 AND c.date >= '2024-03-01'"""
    assert_same_table(forecasts_df.drop("forecast"), run_sql(tables, expected_sql))
    assert all(0 < forecast < np.inf for (forecast,) in rows(forecasts_df, "forecast"))


def test_forecast_beats_naive_baseline_without_lookahead(
    spark, sample_tables, warehouse
):
    candles_df = Inputs(spark, sample_tables)["market_candles"]
    forecasts_df = backtest_volume_forecast(
        candles_df, warehouse, models.FORECAST_START
    )
    [(_, error, naive_error)] = rows(warehouse.read_report("forecast_errors"))
    assert error <= 0.9 * naive_error

    hours = rows(forecasts_df, "date")
    cutoff = timestamp_literal(hours[len(hours) // 2][0])
    inflated_volume = when(
        timestamp_millis("timestamp") >= cutoff, col("volume") * 50
    ).otherwise(col("volume"))
    rerun_df = forecast_volume(
        candles_df.withColumn("volume", inflated_volume), models.FORECAST_START
    )
    up_to_cutoff = col("date") <= cutoff
    assert rows(rerun_df.filter(up_to_cutoff).drop("volume")) == rows(
        forecasts_df.filter(up_to_cutoff).drop("volume")
    )


@pytest.mark.parametrize("training_hours", [0, 11])
def test_forecast_beats_naive_baseline_with_minimal_training_data(
    spark, sample_tables, training_hours
):
    candles_df = Inputs(spark, sample_tables)["market_candles"]
    is_training = timestamp_millis("timestamp") < timestamp_literal(
        models.FORECAST_START
    )
    training_df = (
        candles_df.filter(is_training)
        .orderBy(*candles_df.columns)
        .limit(training_hours)
    )
    forecasts_df = forecast_volume(
        candles_df.filter(~is_training).union(training_df), models.FORECAST_START
    )
    [(hour_count, error, naive_error)] = rows(forecast_errors(forecasts_df))
    assert hour_count >= 500 and error <= 0.95 * naive_error


def test_regimes_cover_each_series_without_overlap(spark, tables):
    coverage_sql = f"WITH {RATE_VALUES_CTE} SELECT series_id, min(date), max(date), count(*) FROM rates GROUP BY 1"
    columns = (
        "series_id",
        "period_no",
        "regime",
        "start_date",
        "end_date",
        "observations",
    )
    coverage = []
    for series_id, group in groupby(
        rows(models.rate_regime_detection(spark, tables), *columns),
        key=lambda row: row[0],
    ):
        periods = list(group)
        assert all(
            a[1] + 1 == b[1] and a[2] != b[2] and a[4] < b[3]
            for a, b in pairwise(periods)
        )
        coverage.append(
            (
                series_id,
                periods[0][3],
                periods[-1][4],
                sum(period[5] for period in periods),
            )
        )
    assert coverage == fetch_sql_rows(tables, coverage_sql)


def test_regimes_recover_synthetic_trends_at_any_scale(spark):
    rng = np.random.default_rng(3)
    drift = np.repeat([0, 1, 0, -1], 120)
    histories = {
        series_id: (scale * (drift + rng.normal(0, 0.7, 480))).cumsum()
        for series_id, scale in (("a", 0.01), ("b", 30))
    }
    regimes_df = detect_regimes(
        series(spark, flat=[2.0] * 50, single=[1.0], **histories)
    )
    actual = rows(regimes_df, "series_id", "period_no", "regime", "observations")
    direction = {"easing": -1, "steady": 0, "tightening": 1}
    for series_id in histories:
        predicted = np.concatenate(
            [
                [direction[regime]] * count
                for key, _, regime, count in actual
                if key == series_id
            ]
        )
        assert (predicted == drift).mean() >= 0.9
    assert actual[-2:] == [("flat", 1, "steady", 50), ("single", 1, "steady", 1)]


def test_flows_by_regime_match_daily_lookup(spark, tables):
    net_inflows = fetch_sql_rows(
        tables,
        f"""WITH {USDT_PAYMENTS_CTE}, owned AS (SELECT lower(address) FROM address_labels WHERE label_type = 'cex')
        SELECT day, sum(if(to_address IN (FROM owned), amount, 0) - if(from_address IN (FROM owned), amount, 0))
        FROM paid GROUP BY day""",
    )
    regimes = rows(
        models.rate_regime_detection(spark, tables),
        "series_id",
        "start_date",
        "end_date",
        "regime",
    )
    regime_flows = defaultdict(list)
    for series_id, group in groupby(regimes, key=lambda row: row[0]):
        periods = list(group)
        for day, net_inflow in net_inflows:
            if periods[0][1] <= day <= periods[-1][2]:
                regime_flows[
                    series_id, max(period for period in periods if period[1] <= day)[3]
                ].append(net_inflow)
    stats = {
        key: (np.mean(flows), np.std(flows, ddof=1) if flows[1:] else None)
        for key, flows in regime_flows.items()
    }
    expected = [
        pytest.approx((*key, len(regime_flows[key]), *stats[key]), abs=1e-6)
        for key in sorted(regime_flows)
    ]
    assert rows(regime_exchange_flows(spark, tables)) == expected


def test_every_payment_gets_a_finite_anomaly_score(spark, tables):
    scored_rows = rows(
        models.transfer_anomaly_scores(spark, tables), "tx_hash", "event_index", "score"
    )
    payment_keys = fetch_sql_rows(
        tables, f"WITH {COIN_PAYMENTS_CTE} SELECT tx_hash, event_index FROM paid"
    )
    assert [row[:2] for row in scored_rows] == payment_keys
    assert all(0 <= score < np.inf for *_, score in scored_rows)


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(5)
    noon = parse_ts("2024-01-01 12:00")
    baseline = [
        (
            sender,
            day,
            noon + timedelta(days=day, hours=offset),
            sender,
            "0xshop",
            "USDT",
            amount * rng.uniform(0.8, 1.2),
        )
        for sender, amount, offset in (("0xsmall", 100, 0), ("0xwhale", 1e6, 14))
        for day in range(60)
    ]
    anomalies = [
        ("size", 0, noon, "0xSMALL", "0xshop", "USDT", 1e6),
        ("timing", 0, noon + timedelta(hours=14), "0xsmall", "0xshop", "USDT", 100.0),
        ("counterparty", 0, noon, "0xsmall", "0xstranger", "USDT", 100.0),
        ("same-entity", 0, noon, "0xsmall", "0xshop2", "USDT", 100.0),
        ("unknown-sender", 0, noon, None, None, "USDT", 100.0),
    ]
    labels_df = frame(
        spark, "address_labels", [("0xshop", "shop"), ("0xSHOP2", "shop")]
    )
    scored_df = score_transfers(
        frame(spark, "token_transfers", baseline + anomalies * 2), labels_df
    )
    top_df = scored_df.orderBy(desc("score")).limit(3)
    assert rows(top_df, "tx_hash", "main_reason") == [
        (reason, reason) for reason in ("counterparty", "size", "timing")
    ]
