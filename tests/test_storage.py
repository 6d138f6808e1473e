"""Tests for input sources, warehouse tables and staging."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error
from pyspark.sql.classic.dataframe import DataFrame

from tests.support import list_data_files, frame, rows, crash_before_write
from tidepeg import Inputs
from tidepeg.scratch import Staged, get_scratch_root
from tidepeg.session import SIZING_CONFIG
from tidepeg.sinks.table import WriteRefused

SCHEMA = "name string, part int, amount bigint"


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_inputs_read_each_file_format(spark, tmp_path, file_format):
    pairs = frame(spark, "spread_pairs", [(1, "DGS10", None), (2, "007", "DGS2")])
    pairs.write.save(
        str(tmp_path / f"spread_pairs.{file_format}"), file_format, header=True
    )
    assert rows(Inputs(spark, str(tmp_path), file_format)["spread_pairs"]) == rows(
        pairs
    )


def test_inputs_read_published_table_from_catalog(spark, warehouse):
    table = warehouse.table(
        "listings", "exchange string, note string, symbol string", ("exchange",)
    )
    for exchange in ("a", "b"):
        table.write(frame(spark, table.schema, [(exchange, "unused", "EUR/USDT")]))
        table.publish("default.exchange_markets")
    assert rows(Inputs(spark, "default", "catalog")["exchange_markets"]) == [
        ("a", "EUR/USDT"),
        ("b", "EUR/USDT"),
    ]
    spark.sql("DROP TABLE default.exchange_markets")


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_modes(spark, warehouse, file_format):
    table = replace(warehouse, format=file_format).table("t", SCHEMA, ("part",))
    first_batch = frame(spark, SCHEMA, [("a", 1, 1), ("b", 2, 2)])
    second_batch = frame(spark, SCHEMA, [("c", 2, 3)])
    assert rows(table.read()) == [] and table.read().dtypes == first_batch.dtypes
    assert table.write(first_batch, "fail") == 2
    with pytest.raises(WriteRefused):
        table.write(second_batch, "fail")
    table.write(second_batch)
    assert rows(table.read()) == [("a", 1, 1), ("b", 2, 2), ("c", 2, 3)]
    table.write(second_batch, "replace_partitions")
    assert rows(table.read()) == [("a", 1, 1), ("c", 2, 3)]
    table.write(second_batch, "replace")
    assert rows(table.read()) == [("c", 2, 3)]


def test_write_rejects_invalid_mode_and_missing_column(spark, warehouse):
    table = warehouse.table("t", SCHEMA)
    batch = frame(spark, SCHEMA, [("a", 1, 1)])
    with pytest.raises(ValueError, match="write mode"):
        table.write(batch, "upsert")
    with pytest.raises(AnalysisException):
        table.write(batch.drop("amount"))
    assert not table.exists()


@pytest.mark.parametrize("name", ["", "..", "a/../..", "/etc", "a/"])
def test_table_name_validation_prevents_path_traversal(warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.table(name, SCHEMA)


def test_merge_does_not_rewrite_unaffected_partitions(spark, warehouse):
    def keep_max_amount(df):
        return df.groupBy("name", "part").agg(F.max("amount").alias("amount"))

    table = warehouse.table("t", SCHEMA, ("part",))
    table.write(frame(spark, SCHEMA, [("a", 1, 1), ("b", 2, 2), ("c", 2, 3)]))
    files_before = list_data_files(f"{table.path}/part=1")
    table.merge(frame(spark, SCHEMA, [("b", 2, 9)]), keep_max_amount)
    assert rows(table.read()) == [("a", 1, 1), ("b", 2, 9), ("c", 2, 3)]
    assert list_data_files(f"{table.path}/part=1") == files_before


def test_failed_merge_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("t", SCHEMA, ("part",))
    batch = frame(spark, SCHEMA, [("a", 1, 1)])
    table.write(batch)
    with pytest.raises(Exception, match="disk full"):
        table.merge(batch, lambda df: df.withColumn("amount", raise_error("disk full")))
    assert rows(table.read()) == [("a", 1, 1)]


def test_merge_recovers_from_crash_during_partition_swap(spark, warehouse):
    table = warehouse.table("t", SCHEMA, ("part",))
    table.write(frame(spark, SCHEMA, [("a", 1, 1), ("b", 2, 2)]))
    with crash_before_write("t"):
        table.merge(frame(spark, SCHEMA, [("c", 2, 3)]), DataFrame.distinct)
    # Simulate a crash after the old partition is deleted but before its replacement is in place.
    table.empty_partition({"part": 2})
    for name in "de":
        table.merge(frame(spark, SCHEMA, [(name, 2, 4)]), DataFrame.distinct)
    assert rows(table.read(), "name") == [(name,) for name in "abcde"]


def test_replace_rows_can_move_rows_and_empty_source_partition(spark, warehouse):
    table = warehouse.table("t", SCHEMA, ("part",))
    updates = frame(spark, SCHEMA, [("a", 3, 9)])
    table.write(frame(spark, SCHEMA, [("a", 1, 1), ("b", 2, 2), ("c", 3, 3)]))
    files_before = list_data_files(f"{table.path}/part=2")
    table.replace_rows(updates.select("name"), updates)
    assert rows(table.read()) == [("a", 3, 9), ("b", 2, 2), ("c", 3, 3)]
    assert list_data_files(f"{table.path}/part=2") == files_before


def test_inputs_do_not_change_session_sizing_config(spark):
    session = spark.newSession()
    Inputs(session, "anywhere")
    assert [session.conf.get(key, None) for key in SIZING_CONFIG] == [None] * len(
        SIZING_CONFIG
    )


def test_staging_collects_metrics_and_deletes_only_its_own_directory(spark):
    other_staged = Staged(spark.range(3))
    with Staged(spark.range(10), largest=F.max("id")) as staged:
        staging_dir = Path(staged.frame.inputFiles()[0].removeprefix("file:")).parent
        assert (staged.rows, staged.metrics["largest"]) == (10, 9)
        assert staging_dir.parent == Path(get_scratch_root(spark).removeprefix("file:"))
    assert not staging_dir.exists()
    assert other_staged.frame.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///scratch/"
    assert get_scratch_root(cluster_session) == "hdfs:///scratch"
