"""Minimiser-based candidate generation for the operators that deduplicate passages.

A window is a fixed number of consecutive words in one text. Its minimiser is the word n-gram with the smallest hash
(the leftmost on a tie), and that hash is its anchor. Identical windows have the same anchor. A segment, or stretch,
is a run of windows that share a minimiser. Each window belongs to exactly one segment, and its duplicates can occur
only in segments with the same anchor.

The first shuffle carries only anchors. Text is fetched only for anchors that occur more than once, and identical
segments are processed once, regardless of the number of copies.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from xxhash import xxh3_128_digest

from tidepeg.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_string_array,
)
from tidepeg.llm.documents import (
    DOCUMENT_KEY,
    DocumentColumns,
    join_to_texts,
    quoted_col,
    stage_and_release_shuffle,
    expand_struct,
)
from tidepeg.llm.tasks import map_blocks, map_slices, columns_to_numpy, sliced_udf
from tidepeg.llm.words import WordSpans
from tidepeg.operators.joins import lookup_join

# Maximum number of segments per anchor indexed in one task. More frequent anchors are hot keys: their windows are
# distributed across the cluster individually and counted, which gives the same result.
BLOCK_STRETCHES = 25_000


def get_minimiser_length(window: int) -> int:
    """Return the minimiser length: long enough to be rare, short enough to be shared by many adjacent windows."""
    return window // 3 + 1


@contextmanager
def repeats(
    texts: DataFrame, window: int, examine: Callable, findings: str
) -> Iterator[DataFrame]:
    """Run ``examine`` on the distinct segments of keyed texts and join its matches back to every occurrence.

    ``examine`` receives the window length and a block containing all distinct segments for a set of anchors. Each
    row has a ``fingerprint``, ``text``, ``copies`` (occurrence count), ``pivot`` (word offset of the minimiser) and
    ``first`` (first occurrence in the corpus). It returns columns matching the ``findings`` schema: ``fingerprint``,
    the ``start`` and ``end`` word offsets in that segment and, optionally, the span's first occurrence as ``source``.

    The yielded DataFrame identifies matches by document key rather than fingerprint, with word offsets relative to
    the start of the document. It is valid only inside the ``with`` block.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    with stage_and_release_shuffle(
        map_slices(texts, partial(_extract_anchors, window), _ANCHORS)
    ) as anchors:
        candidates = stage_and_release_shuffle(_filter_recurring_anchors(anchors.frame))
    with candidates:
        segments = stage_and_release_shuffle(
            map_slices(
                join_to_texts(texts, candidates.frame),
                partial(_extract_segments, window),
                _STRETCHES,
            )
        )
    with segments:
        deduped = segments.frame.groupBy("anchor", "fingerprint", "pivot", "text").agg(
            count("*").alias("copies"),
            F.min(struct(*DOCUMENT_KEY, "start")).alias("first"),
        )
        matches = map_blocks(
            deduped.filter("text is not null"),
            ["anchor"],
            partial(examine, window),
            findings,
        )
        hot_key_matches = deduped.filter("text is null and copies > 1").withColumns(
            {"start": lit(0), "end": lit(window), "source": col("first")}
        )
        occurrences = segments.frame.select(
            "fingerprint", *DOCUMENT_KEY, col("start").alias("place")
        )
        joined = lookup_join(
            occurrences,
            matches.union(hot_key_matches.select(*matches.columns)),
            ["fingerprint"],
            "inner",
        )
        yield joined.withColumns(
            {name: col(name) + col("place") for name in ("start", "end")}
        )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent (``start``, ``end``) spans into a sorted array of disjoint spans."""

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    bounds = struct(
        sort_array(spans["start"]).alias("starts"),
        sort_array(spans["end"]).alias("ends"),
    )
    return transform(array(bounds), merge_bounds)[0]


def cut_spans(docs: DataFrame, spans: str, columns: DocumentColumns) -> DataFrame:
    """Remove merged word spans and their trailing whitespace from the text, adding ``n_words`` and ``n_removed``."""
    result = sliced_udf(
        _cut_spans_batch, "struct<text: string, n_words: long, n_removed: long>"
    )(quoted_col(columns.text), col(spans))
    text = when(quoted_col(columns.text).isNotNull(), result["text"]).alias(
        columns.text
    )
    return expand_struct(
        docs,
        struct(text, *[result[name].alias(name) for name in ("n_words", "n_removed")]),
    )


_ANCHORS = "id long, digest long, anchor long, start int, windows int, pivot int"
_STRETCHES = "id long, digest long, anchor long, start int, pivot int, fingerprint binary, text binary"


def _filter_recurring_anchors(anchors: DataFrame) -> DataFrame:
    """For each document, collect the segments whose anchor occurs more than once in the corpus into ``wanted``."""
    counts = anchors.groupBy("anchor").count().filter("count > 1")
    recurring = counts.select(
        "anchor", (col("count") > BLOCK_STRETCHES).alias("crowded")
    )
    return (
        lookup_join(anchors, recurring, ["anchor"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(
                collect_set(struct("start", "windows", "pivot", "anchor", "crowded"))
            ).alias("wanted")
        )
    )


def _extract_anchors(window: int, batch: pa.RecordBatch) -> tuple:
    words = WordSpans(batch["text"])
    ngram_hashes = words.gram_hashes(get_minimiser_length(window))

    # Compute the sliding minimum of packed (hash, position) values by repeatedly widening the range.
    minima = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    width = 1
    ngrams_per_window = window - get_minimiser_length(window) + 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    window_starts = np.flatnonzero(words.remaining() >= window)
    minimisers = (minima[window_starts] & 0xFFFFFFFF).view(np.int64)
    run_offsets = find_run_offsets(minimisers)
    starts = window_starts[run_offsets[:-1]]
    pivots = minimisers[run_offsets[:-1]]
    rows = np.searchsorted(words.firsts, starts, "right") - 1
    keys = [batch[name].take(rows) for name in DOCUMENT_KEY]
    return (
        *keys,
        ngram_hashes[pivots].view(np.int64),
        starts - words.firsts[rows],
        np.diff(run_offsets),
        pivots - starts,
    )


def _extract_segments(window: int, batch: pa.RecordBatch) -> tuple:
    candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
    starts, n_windows, pivots, anchors, is_hot_key = columns_to_numpy(
        candidates, "start", "windows", "pivot", "anchor", "crowded"
    )
    lengths, pivots = np.where(is_hot_key, window, n_windows + window - 1), np.where(
        is_hot_key, 0, pivots
    )
    n_splits = np.where(is_hot_key, n_windows, 1)
    rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
    starts = concat_ranges(starts, n_splits)
    rows, lengths, pivots, anchors, is_hot_key = (
        np.repeat(a, n_splits) for a in (rows, lengths, pivots, anchors, is_hot_key)
    )

    words = WordSpans(batch["text"])
    data = words.data.tobytes()
    word_offsets = words.firsts[rows] + starts
    byte_ranges = zip(
        words.starts[word_offsets].tolist(),
        words.ends[word_offsets + lengths - 1].tolist(),
        strict=True,
    )
    segment_texts = [b" ".join(data[start:end].split()) for start, end in byte_ranges]
    keys = [batch[name].take(rows) for name in DOCUMENT_KEY]
    fingerprints = list(map(xxh3_128_digest, segment_texts))
    return (
        *keys,
        anchors,
        starts,
        pivots,
        fingerprints,
        pa.array(segment_texts, pa.binary(), mask=is_hot_key),
    )


def _cut_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = WordSpans(texts)
    rows = pc.list_parent_indices(spans).to_numpy()
    starts, ends = (
        words.firsts[rows] + bound.to_numpy() for bound in spans.flatten().flatten()
    )
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[ends], words.text_offsets[rows + 1]
        )
        - byte_starts
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts)).astype(np.int64)

    remaining_bytes = np.delete(words.data, concat_ranges(byte_starts, byte_lengths))
    cleaned_texts = to_string_array(
        remaining_bytes,
        words.text_offsets - counts_to_offsets(sum_per_text(byte_lengths)),
    )
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts, sum_per_text(ends - starts)],
        ["text", "n_words", "n_removed"],
    )
