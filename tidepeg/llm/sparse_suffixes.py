"""Exact substring deduplication with a sparse suffix array, keeping the first occurrence of each passage.

Only suffixes that start at a minimiser are indexed (see ``stretches``), about one word in seventeen. Two copies of
a sufficiently long passage select the same minimiser. Shuffling by minimiser acts as the first pass of the suffix
sort. Each task then finishes sorting its suffixes and compares adjacent ones to extend matches to the right.
Sorting the left contexts of the same positions extends matches to the left. Suffixes connected through adjacent
entries in both orders share a full window, so no duplicate is missed when other suffixes sort between them.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    sort_array,
    struct,
    when,
)

from tidepeg.llm.arrays import find_run_offsets
from tidepeg.llm.documents import (
    DEFAULT_COLUMNS,
    DOCUMENT_KEY,
    DocumentColumns,
    from_internal_id,
    stage_and_release_shuffle,
)
from tidepeg.llm.stretches import cut_spans, merge_spans, get_minimiser_length, repeats
from tidepeg.llm.tasks import columns_to_numpy
from tidepeg.llm.words import WordSpans

_MATCH_SCHEMA = "fingerprint binary, start int, end int, source struct<id: long, digest: long, start: int>"


def remove_later_repeats(
    docs: DataFrame, min_words: int = 50, columns: DocumentColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs earlier, ordered by id and start position.

    Adds ``repeated_spans`` (including first occurrences), ``removed_spans``, ``source_ids`` (the documents where the
    removed spans first occur), ``n_words`` (before removal) and ``n_removed``. Spans are word offsets with a
    ``start`` and an exclusive ``end``. Whitespace in the remaining text is preserved.

    Texts are not truncated. Null and empty texts have no words and are left unchanged. Null ids sort last, and ties
    on id are broken by a hash of the text. Rows with the same id and text count as duplicates, but neither precedes
    the other. Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    span = struct("start", "end")
    is_later_occurrence = col("source") != struct(*DOCUMENT_KEY, "start")
    aggregations = {
        "repeated_spans": merge_spans(collect_set(span)),
        "removed_spans": merge_spans(collect_set(when(is_later_occurrence, span))),
        "source_ids": sort_array(
            collect_set(when(is_later_occurrence, from_internal_id("source.id")))
        ),
    }
    with repeats(
        columns.keyed(docs), min_words, _find_matches, _MATCH_SCHEMA
    ) as matches:
        spans = stage_and_release_shuffle(
            matches.groupBy(*DOCUMENT_KEY).agg(
                *[expr.alias(name) for name, expr in aggregations.items()]
            )
        )
    annotated = columns.annotated(docs, spans.frame).withColumns(
        {name: coalesce(name, array()) for name in aggregations}
    )
    return cut_spans(annotated, "removed_spans", columns)


class _SortedContexts:
    """Sorted left or right word contexts of the given positions, with their longest common prefix (LCP) array."""

    def __init__(
        self,
        word_ids: np.ndarray,
        positions: np.ndarray,
        context_lengths: np.ndarray,
        direction: int,
    ):
        offsets = np.arange(context_lengths.max() + 1)
        sentinels = -1 - np.arange(len(positions), dtype=np.int32)
        context_words = word_ids.take(
            positions[:, None] + direction * offsets, mode="clip"
        )
        contexts = np.where(
            offsets < context_lengths[:, None], context_words, sentinels[:, None]
        )
        order = np.argsort(contexts.view(f"V{contexts[0].nbytes}").ravel())
        self._places = np.argsort(order)
        self._shared_with_previous = np.append(
            0, (contexts[order[1:]] == contexts[order[:-1]]).argmin(axis=1)
        )

    def runs(self, prefix_length: int) -> np.ndarray:
        """Return a group id per position, shared by contexts whose first ``prefix_length`` words match."""
        return np.cumsum(self._shared_with_previous < prefix_length)[self._places]


def _find_matches(min_words: int, block: pa.RecordBatch) -> tuple:
    # The segments of a text cover consecutive ranges of windows, so sorting segments also sorts their windows.
    block = block.take(
        np.lexsort([field.to_numpy() for field in reversed(block["first"].flatten())])
    )
    words = WordSpans(block["text"])
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    n_before, copies = columns_to_numpy(block, "pivot", "copies")
    n_after = words.counts - n_before
    pivots = words.firsts[:-1] + n_before
    right = _SortedContexts(word_ids, pivots, n_after, 1)
    left = _SortedContexts(word_ids, pivots - 1, n_before, -1)

    # For each window around a minimiser, indexed left to right, find the first suffix with an identical window.
    max_left_length = min_words - get_minimiser_length(min_words)
    sources = np.full((len(block), max_left_length + 1), -1)
    for left_length in range(max_left_length + 1):
        rows = np.flatnonzero(
            (n_before >= left_length) & (n_after >= min_words - left_length)
        )
        window_keys = (
            right.runs(min_words - left_length) << 32 | left.runs(left_length)
        )[rows]
        order = np.argsort(window_keys, kind="stable")
        rows = rows[order]
        group_offsets = find_run_offsets(window_keys[order])
        is_duplicate = np.add.reduceat(copies[rows], group_offsets[:-1]) > 1
        sources[rows, max_left_length - left_length] = np.repeat(
            np.where(is_duplicate, rows[group_offsets[:-1]], -1), np.diff(group_offsets)
        )

    rows, shifts = np.nonzero(sources >= 0)
    run_offsets = find_run_offsets(
        rows, sources[rows, shifts], shifts - np.arange(len(shifts))
    )
    rows = rows[run_offsets[:-1]]
    shifts = shifts[run_offsets[:-1]]
    starts = n_before[rows] - max_left_length + shifts
    source_rows = sources[rows, shifts]
    *source_key, segment_starts = block["first"].take(source_rows).flatten()
    source_starts = (
        segment_starts.to_numpy() + n_before[source_rows] - max_left_length + shifts
    ).astype(np.int32)
    source = pa.StructArray.from_arrays(
        [*source_key, source_starts], [*DOCUMENT_KEY, "start"]
    )
    return (
        block["fingerprint"].take(rows),
        starts,
        starts + np.diff(run_offsets) + min_words - 1,
        source,
    )
