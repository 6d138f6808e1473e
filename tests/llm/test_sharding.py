import math
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns
from tests.support import frame, get_physical_plan, rows
from tidepeg.llm.inputs import read_table
from tidepeg.llm.queries import document_shards
from tidepeg.llm.sharding import (
    _sample_hypergeometric,
    sample_communication_matrix,
    shard_rows,
    write_shards,
)


def get_expected_slots(num_rows: int, num_shards: int) -> list[tuple]:
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_shards_are_balanced_and_independent_of_input_partitioning(spark):
    docs = documents(spark, [(doc_id, "one text for all") for doc_id in range(1003)])
    sharded_df = shard_rows(docs, 7)
    assignments = rows(sharded_df, "shard", "slot", "doc_id")
    assert [row[:2] for row in assignments] == get_expected_slots(1003, 7)
    assert sorted(row[2] for row in assignments) == list(range(1003))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(sharded_df))
    assert (
        rows(shard_rows(docs.repartition(5), 7), "shard", "slot", "doc_id")
        == assignments
    )
    assert (
        len(
            set(rows(shard_rows(docs, 7, seed=1), "shard", "slot", "doc_id"))
            & set(assignments)
        )
        < 10
    )


def test_sample_splits_into_forty_shards_without_data_loss(spark, sample_tables):
    actual = rows(
        document_shards(spark, sample_tables),
        "doc_id",
        "size",
        "text_crc32",
        "shard",
        "slot",
    )
    texts = [
        (row[0], (row[1] or "").encode())
        for row in rows(read_table(spark, sample_tables, "documents"))
    ]
    assert [row[:3] for row in actual] == [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    ]
    assert sorted(row[3:] for row in actual) == get_expected_slots(len(texts), 40)


def test_samples_follow_hypergeometric_distribution(spark):
    num_good = 7
    num_bad = 13
    num_draws = 9
    num_trials = 20_000
    size_cols = (lit(size).cast("long") for size in (num_good, num_bad, num_draws))
    observed = Counter(
        successes
        for (successes,) in rows(
            spark.range(num_trials).select(
                _sample_hypergeometric(*size_cols, col("id"))
            )
        )
    )
    for successes in range(num_good + 1):
        expected = (
            num_trials
            * math.comb(num_good, successes)
            * math.comb(num_bad, num_draws - successes)
            / math.comb(num_good + num_bad, num_draws)
        )
        assert abs(observed[successes] - expected) < 4 * math.sqrt(expected)


def test_communication_matrix_has_exact_marginals_for_billions_of_rows(spark):
    block_sizes = {0: 3_000_000_000, 1: 5, 3: 2_000_000_001}
    matrix_df = sample_communication_matrix(
        frame(spark, "block bigint, count bigint", block_sizes.items()), 2, 3, seed=0
    )
    shard_sizes = Counter()
    for block, splits in sorted(matrix_df.collect()):
        ends = [split.start for split in splits[1:]] + [block_sizes.get(block, 0)]
        for split, end in zip(splits, ends, strict=True):
            assert split.arrival == shard_sizes[split.shard]
            assert end - split.start == pytest.approx(
                block_sizes.get(block, 0) / 3, rel=1e-3, abs=5
            )
            shard_sizes[split.shard] += end - split.start
    assert shard_sizes == {0: 1_666_666_669, 1: 1_666_666_669, 2: 1_666_666_668}


def test_edge_case_rows_get_unique_slots_and_are_written_in_order(spark, tmp_path):
    sharded_df = shard_rows(
        add_conflicting_columns(documents(spark, make_edge_case_rows())), 4
    )
    assert rows(sharded_df, "shard", "slot") == get_expected_slots(
        len(make_edge_case_rows()), 4
    )
    assert Counter(rows(sharded_df, "doc_id", "text", "row")) == Counter(
        (*row, "mine") for row in make_edge_case_rows()
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_file = [
        pq.read_table(file, columns=["slot"])["slot"].to_pylist()
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sum(map(len, slots_per_file)) == len(make_edge_case_rows()) and all(
        slots == sorted(slots) for slots in slots_per_file
    )


def test_tables_with_fewer_rows_than_shards(spark):
    assert rows(shard_rows(documents(spark, []), 40)) == []
    assert rows(shard_rows(documents(spark, [(1, "a")]), 40)) == [(1, "a", 0, 0)]
    with pytest.raises(ValueError):
        shard_rows(documents(spark, []), 0)
