"""Exact deduplication using counting quotient filters, verified by comparing the texts byte for byte.

Each partition counts its text fingerprints in one filter per shard (``share``) of the fingerprint space, and each
shard's filters are merged losslessly. A text with a million copies takes only one counter per filter. Only texts whose
fingerprint occurs more than once are compared, so a hash collision adds work but never drops a row.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from tidepeg.llm.arrays import find_run_offsets
from tidepeg.llm.documents import (
    DEFAULT_COLUMNS,
    DOCUMENT_KEY,
    DocumentColumns,
    from_internal_id,
    quoted_col,
    stage_and_release_shuffle,
)
from tidepeg.llm.quotient_filter import CountingQuotientFilter
from tidepeg.llm.tasks import map_batches, map_blocks
from tidepeg.llm.words import collapse_whitespace
from tidepeg.operators.joins import lookup_join
from tidepeg.session import get_fixed_partition_count
from tidepeg.workers import coalesce_batches

# A task flushes its filters and starts new ones after reading this many fingerprints.
_FINGERPRINTS_PER_FLUSH = 1 << 21


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_whitespace,
    columns: DocumentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Add ``keep_id`` (the smallest id with the same normalised text), ``group_size`` and ``kept`` to every row.

    Texts are compared in full, a null text equals an empty one, and null ids sort last. Repeated rows all count
    towards ``group_size`` and get the same result. Empty input gives empty output, and existing columns with the
    same names as the output columns are overwritten.
    """
    groups_df = _find_duplicate_groups(columns.keyed(docs), normalise)
    marked_df = columns.annotated(docs, groups_df)
    is_unique = col("group_size").isNull()
    return marked_df.withColumns(
        {
            "keep_id": when(is_unique, quoted_col(columns.id).cast("long")).otherwise(
                from_internal_id("keep_id")
            ),
            "group_size": coalesce("group_size", lit(1)),
            "kept": is_unique | col("kept"),
        }
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_whitespace,
    columns: DocumentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, unchanged, with one row per id and text."""
    return columns.thinned(docs, _find_duplicate_groups(columns.keyed(docs), normalise))


def find_duplicate_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Return the duplicate values in the ``fingerprint`` column, which must hold uniformly distributed longs."""
    build_filters = partial(
        _build_partition_filters, get_fixed_partition_count(fingerprints.sparkSession)
    )
    filters_df = map_batches(
        fingerprints.select("fingerprint"),
        lambda batches: map(
            build_filters, coalesce_batches(batches, _FINGERPRINTS_PER_FLUSH)
        ),
        "share long, filter binary",
    )
    return map_blocks(
        filters_df, ["share"], _find_duplicates_in_filters, "fingerprint long"
    )


def fingerprint(text: Column) -> Column:
    """Return the 64-bit hash used to count occurrences of a text."""
    return xxhash64(text)


def _find_duplicate_groups(
    texts: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Compute ``keep_id``, ``group_size`` and ``kept`` for each document with a duplicate fingerprint."""
    texts = texts.withColumn("text", normalise(col("text"))).withColumn(
        "fingerprint", fingerprint(col("text"))
    )
    with (
        stage_and_release_shuffle(find_duplicate_fingerprints(texts)) as duplicates,
        stage_and_release_shuffle(
            lookup_join(texts, duplicates.frame, ["fingerprint"], "semi")
            .groupBy("text", *DOCUMENT_KEY)
            .count()
        ) as candidates,
    ):
        groups_df = candidates.frame.groupBy("text").agg(
            F.min(struct(*DOCUMENT_KEY)).alias("first"),
            F.sum("count").alias("group_size"),
        )
        members_df = lookup_join(candidates.frame, groups_df, ["text"], "inner")
        is_kept = col("first") == struct(*DOCUMENT_KEY)
        return stage_and_release_shuffle(
            members_df.select(
                *DOCUMENT_KEY,
                col("first.id").alias("keep_id"),
                "group_size",
                is_kept.alias("kept"),
            )
        ).frame


def _build_partition_filters(shares: int, batch: pa.RecordBatch) -> tuple:
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    fingerprints = fingerprints[np.argsort(fingerprints % shares)]
    shard_ids = (fingerprints % shares).view(np.int64)
    shard_starts = find_run_offsets(shard_ids)[:-1]
    shards = np.split(fingerprints, shard_starts[1:])
    return shard_ids[shard_starts], [
        CountingQuotientFilter.of(shard, np.ones_like(shard)).to_bytes()
        for shard in shards
    ]


def _find_duplicates_in_filters(block: pa.RecordBatch) -> tuple:
    filter_bytes = block["filter"].to_pylist()
    duplicates = []
    for start, stop in pairwise(find_run_offsets(block["share"].to_numpy())):
        merged = CountingQuotientFilter.merged(
            map(CountingQuotientFilter.from_bytes, filter_bytes[start:stop])
        )
        fingerprints, counts = merged.entries()
        duplicates.append(fingerprints[counts > 1].view(np.int64))
    return (np.concatenate(duplicates),)
