"""Tests for reading CSV exports made up of many small files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import frame, rows
from tidepeg.session import override_config
from tidepeg.sinks.csv_export import export_csv, read_export

SCHEMA = "id bigint, text string"


def write_file(export_dir: Path, tag: object, lines: list[str], part: int = 0) -> None:
    partition_dir = export_dir / f"tag={tag}"
    partition_dir.mkdir(exist_ok=True)
    (partition_dir / f"part-{part}.csv").write_text(
        "".join(f"{line}\n" for line in lines)
    )


def test_small_files_share_tasks_and_large_files_do_not(spark, tmp_path):
    for i in range(200):
        write_file(tmp_path, i, ["id,text", f"{i},small"])
    for part in range(4):
        write_file(tmp_path, "hot", ["id,text", *[f"0,{'x' * 1000}"] * 3000], part)
    with override_config(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        export_df = read_export(spark, str(tmp_path), SCHEMA)
        rows_per_task = [
            count
            for (count,) in rows(
                export_df.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert (
        sum(rows_per_task) == 12_200
        and len(rows_per_task) <= 10
        and max(rows_per_task) < 6000
    )


def test_partition_discovery_limits_tasks_and_preserves_session_config(spark, tmp_path):
    for i in range(100):
        write_file(tmp_path, i, ["id,text"])
    original_conf = spark.conf.getAll
    tracker = spark.sparkContext.statusTracker()
    export_df = read_export(spark, str(tmp_path), SCHEMA)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    (listing_stage_id,) = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert export_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert rows(export_df) == []


def test_round_trips_null_empty_duplicate_and_long_strings(spark, tmp_path):
    texts = [None, "", " ", '"', '""a"', "a,b", "a\nb", "a\r\nb", "\r", " é/:😀 ", "\\"]
    input_rows = [(i // 2, texts[i // 2 % len(texts)]) for i in range(200_000)]
    input_rows.append((200_000, 'long "text",\n' * 10_000))
    export_csv(
        frame(spark, SCHEMA, input_rows).withColumn("tag", lit("t")),
        str(tmp_path),
        ["tag"],
        ["id"],
        "append",
    )
    assert rows(read_export(spark, str(tmp_path), SCHEMA), "id", "text") == input_rows


# The malformed files are synthetic test data.
@pytest.mark.parametrize(
    "lines",
    [
        ["id,other", "1,a"],
        ["id,text,a,b,c"],
        ["id,text", "1,a,b"],
        ["id,text", "1,,,,,"],
    ],
)
def test_raises_on_schema_mismatch(spark, tmp_path, lines):
    write_file(tmp_path, "t", lines)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_export(spark, str(tmp_path), SCHEMA).collect()
