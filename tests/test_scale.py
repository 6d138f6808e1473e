"""Tests for query plan behaviour at cluster scale, reproduced on small data by lowering Spark's size thresholds."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    input_file_name,
    lit,
    rand,
    row_number,
    spark_partition_id,
    when,
)

from tests.support import (
    LARGE_INPUT_CONF,
    list_data_files,
    frame,
    get_physical_plan,
    rows,
)
from tidepeg import Inputs
from tidepeg.operators import graph
from tidepeg.operators.bars import summarise_requests
from tidepeg.operators.joins import pair_join
from tidepeg.operators.labels import enrich_side, entities
from tidepeg.operators.ordering import number_rows, top_n_per_group
from tidepeg.operators.pairs import resolve_requests
from tidepeg.queries.flows import flow_hourly_chunks
from tidepeg.queries.markets import depeg_episodes
from tidepeg.queries.quality import landing_health
from tidepeg.session import configure, override_config


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with override_config(
        spark, LARGE_INPUT_CONF | {"spark.sql.maxMetadataStringLength": "2000"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return skewed payments, with a third of the rows sent to one address."""
    receiver = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(90_000, numPartitions=16).select(
        receiver.alias("to_address"), rand(1).alias("amount")
    )


def test_plan_check_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(3)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(row_number().over(Window.orderBy("id"))),
    ):
        with pytest.raises(AssertionError):
            rows(unscalable_df)


@pytest.mark.parametrize("partitions", [32, 2100])
def test_label_join_splits_skewed_partition(spark, skewed, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    labels = skewed.select(
        col("to_address").alias("address"), lit("entity").alias("label")
    )
    totals = (
        enrich_side(skewed, entities(labels), "to")
        .groupBy("to_entity")
        .agg(F.count("*"), F.sum("amount"))
    )
    assert rows(totals)[0][:2] == ("entity", 90_000)
    assert "skew=true" in get_physical_plan(totals)


def test_configure_warns_when_aqe_is_disabled(spark):
    with override_config(spark, {"spark.sql.adaptive.enabled": "false"}), pytest.warns(
        match="adaptive.enabled=true"
    ):
        configure(spark)


def test_number_rows_distributes_skewed_key(skewed):
    numbered = number_rows(skewed, ["to_address"], "number")
    assert rows(numbered, "number") == [(number,) for number in range(1, 90_001)]
    assert max(rows(numbered.groupBy(input_file_name()).count(), "count")) < (15_000,)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 10, Partial" in get_physical_plan(
        top_n_per_group(skewed, ["to_address"], ["amount"], 10)
    )


def test_page_rank_handles_hub_with_multiple_shards(spark):
    num_leaves = 25_000
    edges = spark.range(num_leaves).selectExpr(
        "'hub' AS src", "string(id) AS dst", "double(1) AS weight"
    )
    scores = dict(rows(graph.page_rank(edges, iterations=1)))
    assert scores.pop("hub") * (1 + num_leaves) == pytest.approx(
        1 - 0.85 / (1 + num_leaves), rel=1e-12
    )
    assert len(scores) == num_leaves and len(set(scores.values())) == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_tables):
    plan = get_physical_plan(flow_hourly_chunks(spark, sample_tables))
    assert (
        "EqualTo(symbol,USDT)" in plan and "GreaterThanOrEqual(block_timestamp," in plan
    )
    assert (
        "ReadSchema: struct<block_timestamp:timestamp,symbol:string,amount:double>"
        in plan
    )
    assert "In(symbol, [" in get_physical_plan(depeg_episodes(spark, sample_tables))


def test_landing_health_scans_once_and_parses_each_json_type_once(spark, sample_tables):
    plan = get_physical_plan(landing_health(spark, sample_tables))
    assert (plan.count("FileScan"), plan.count("from_json(")) == (1, 5)


def test_time_range_is_pushed_down_to_both_scans_with_many_markets(
    spark, sample_tables
):
    inputs = Inputs(spark, sample_tables)
    period_exprs = [
        "timestamp'2024-01-02 00:10' AS start_ts",
        "timestamp'2024-01-03' AS end_ts",
    ]
    requests = spark.range(500).selectExpr(
        "id AS request_id", "'x' AS exchange", "string(id) AS symbol", *period_exprs
    )
    plan = get_physical_plan(
        summarise_requests(requests, inputs["market_trades"], inputs["market_candles"])
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    pushed_filters = "GreaterThanOrEqual(timestamp,1704153600000), LessThanOrEqual(timestamp,1704240000000)"
    assert len(scans) >= 2 and all(pushed_filters in scan for scan in scans)


def test_partitions_outside_batch_are_pruned(spark, warehouse):
    table = warehouse.table("t", "id bigint, part bigint", ("part",))
    table.write(spark.range(6).withColumn("part", col("id")))
    # Corrupt a partition between the batch's two partitions, so the read fails unless it is pruned.
    next(iter(list_data_files(f"{table.path}/part=2"))).write_text("made-up damage")
    assert rows(
        table.partitions_of(frame(spark, "part bigint", [(1,), (4,)])), "id"
    ) == [(1,), (4,)]


def test_pair_join_distributes_key_skewed_on_both_sides(spark):
    df = frame(spark, "key string, id int", [("hot", number) for number in range(4000)])
    with override_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        pairs = pair_join(df.toDF("key", "a").limit(100), df.toDF("key", "b"), ["key"])
        partition_sizes = [
            count
            for (count,) in rows(pairs.groupBy(spark_partition_id()).count(), "count")
        ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 170_000


@pytest.mark.parametrize("repeats", [0, 2, 2000])
def test_pair_join_shuffles_each_side_once_regardless_of_skew(spark, repeats):
    left = frame(
        spark,
        "key string, a int",
        [("k", 1), ("k", 1), ("", 2), (None, 3), ("alone", 4)],
    )
    right = frame(
        spark,
        "key string, b int",
        [("", None), *[(key, b) for key in ("k", None) for b in range(repeats)]],
    )
    # Rebuild from RDDs to drop size statistics, so Spark plans both sides as large tables.
    left, right = (spark.createDataFrame(df.rdd, df.schema) for df in (left, right))
    with override_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "256k"}):
        pairs = pair_join(left, right, ["key"])
        assert get_physical_plan(pairs).count("Exchange hashpartitioning") == 2
        assert rows(pairs) == [
            ("", 2, None),
            *sorted([("k", 1, b) for b in range(repeats)] * 2),
        ]


def make_full_year_requests(spark, num_requests):
    period_exprs = [
        "timestamp'2024-01-01 00:10' AS start_ts",
        "timestamp'2025-01-01' AS end_ts",
    ]
    return spark.range(num_requests).selectExpr(
        "id AS request_id",
        "string(id) AS exchange",
        "string(id) AS symbol",
        *period_exprs,
    )


def test_rollup_partition_count_scales_with_trade_count(spark):
    def get_partition_count(num_trades):
        market_exprs = [
            "string(id % 3) AS exchange",
            "string(id % 3) AS symbol",
            "1704067200000 + id AS timestamp",
        ]
        trades = spark.range(num_trades).selectExpr(
            *market_exprs, "string(id) AS id", "1d AS price", "1d AS amount"
        )
        summaries = summarise_requests(
            make_full_year_requests(spark, 3),
            trades,
            frame(spark, "market_candles", []),
        )
        return max(
            int(number)
            for number in re.findall(
                r"(\d+)\), REPARTITION_BY", get_physical_plan(summaries)
            )
        )

    assert get_partition_count(50_000_000) >= 9 * get_partition_count(5_000_000)


def test_large_request_table_is_not_broadcast(spark, sample_tables):
    inputs = Inputs(spark, sample_tables)
    requests = make_full_year_requests(spark, 20_000)
    with override_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        plan = get_physical_plan(
            summarise_requests(
                requests, inputs["market_trades"], inputs["market_candles"]
            )
        )
    assert not re.search(r"BroadcastHashJoin .*Inner", plan)


def test_market_catalogue_is_not_broadcast(spark, sample_tables):
    inputs = Inputs(spark, sample_tables)
    with override_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert "Broadcast" not in get_physical_plan(
            resolve_requests(inputs["pair_requests"], inputs["exchange_markets"])
        )
