from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length, xxhash64

from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns
from tests.support import rows
from tidepeg.llm import exact_dedup
from tidepeg.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from tidepeg.llm.quotient_filter import CountingQuotientFilter

FINGERPRINTS = st.lists(
    st.integers(0, 2**64 - 1) | st.integers(2**64 - 5, 2**64 - 1),
    min_size=1,
    max_size=600,
)


@given(st.lists(FINGERPRINTS, min_size=1, max_size=4))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    filters = [
        CountingQuotientFilter.of(
            np.uint64(partition), np.full(len(partition), 100, np.uint8)
        )
        for partition in partitions
    ]
    merged = CountingQuotientFilter.merged(
        CountingQuotientFilter.from_bytes(cqf.to_bytes()) for cqf in filters
    )
    expected = Counter(value for partition in partitions for value in partition)
    assert list(zip(*merged.entries(), strict=True)) == [
        (value, 100 * n) for value, n in sorted(expected.items())
    ]


def test_only_duplicate_fingerprints_are_candidates(spark):
    fingerprints_df = spark.range(20_000, numPartitions=3).select(
        xxhash64(col("id") % 19_990).alias("fingerprint")
    )
    assert rows(find_duplicate_fingerprints(fingerprints_df)) == rows(
        spark.range(10).select(xxhash64("id"))
    )


def test_fingerprint_collisions_are_resolved_by_content(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "fingerprint", lambda text: length(text).cast("long")
    )
    docs = documents(
        spark, [(4, "a b"), (2, "a\t\n b"), (3, "a c"), (5, "A b"), (6, " a b")]
    ).repartition(3)
    assert rows(
        mark_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 2, 2, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]


def test_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    marked_df = mark_exact_duplicates(docs)
    assert marked_df.count() == len(make_edge_case_rows())
    assert rows(
        marked_df.filter("group_size > 1 or doc_id is null"),
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "id",
    ) == [
        (None, None, 1, True, "mine"),
        (None, -12, 2, False, "mine"),
        (-12, -12, 2, True, "mine"),
        (1, 1, 2, True, "mine"),
        (2, 1, 2, False, "mine"),
        (11, 11, 2, True, "mine"),
        (11, 11, 2, True, "mine"),
    ]
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        -12,
        1,
        3,
        4,
        5,
        6,
        9,
        9,
        11,
    ]


def test_empty_table(spark):
    assert rows(mark_exact_duplicates(documents(spark, []))) == []
