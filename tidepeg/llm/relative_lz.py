"""Substring deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

The corpus serves as its own reference. It is partitioned by content into reference blocks (see ``stretches``), and
each block is indexed with a suffix array. Documents are factorised greedily, one segment at a time: the next factor
is the longest word sequence that also occurs elsewhere in the reference. A match of at least one window can only
occur in the segment's own block, so parsing against that single block is equivalent to parsing against all blocks.

Long factors are duplicate spans. Greedy parsing can split a duplicate into two short factors, so the windows that
cross each factor boundary are also checked, which makes the result exact.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, struct

from tidepeg.llm.arrays import counts_to_run_ids, concat_ranges
from tidepeg.llm.documents import (
    DEFAULT_COLUMNS,
    DOCUMENT_KEY,
    DocumentColumns,
    stage_and_release_shuffle,
)
from tidepeg.llm.stretches import cut_spans, merge_spans, repeats
from tidepeg.llm.words import WordSpans


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = 35, columns: DocumentColumns = DEFAULT_COLUMNS
) -> DataFrame:
    """Remove every span of ``min_words`` words that occurs at more than one position in the input.

    All occurrences are removed, including those within a single document, and whitespace in the remaining text is
    preserved. Adds the duplicate ``spans`` (``start`` and exclusive ``end``, as word offsets), ``n_words`` (the
    count before removal) and ``n_removed``.

    Texts are read in full. Null and empty texts have no words and are left unchanged. Rows with a null or
    non-unique id are treated as separate documents, and identical rows count as duplicates of each other. Empty
    input produces empty output. Input columns with the same names as the output columns are overwritten.
    """
    with repeats(
        columns.keyed(docs),
        min_words,
        _find_duplicate_spans,
        "fingerprint binary, start int, end int",
    ) as matches_df:
        staged_spans = stage_and_release_shuffle(
            matches_df.groupBy(*DOCUMENT_KEY).agg(
                merge_spans(collect_set(struct("start", "end"))).alias("spans")
            )
        )
    marked_df = columns.annotated(docs, staged_spans.frame).withColumn(
        "spans", coalesce("spans", array())
    )
    return cut_spans(marked_df, "spans", columns)


class ReferenceIndex:
    """A suffix array sorted by at least the first ``depth`` symbols. The input must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray, depth: int):
        # Prefix doubling: level n ranks the substring of 2**n symbols starting at each position.
        self._levels = [symbols.astype(np.int32)]
        while (width := 1 << (len(self._levels) - 1)) < depth:
            rank_pairs = self._levels[-1].astype(np.int64) << 32
            rank_pairs[:-width] += self._levels[-1][width:]
            self._levels.append(
                np.unique(rank_pairs, return_inverse=True)[1].astype(np.int32)
            )
        self._suffixes = np.argsort(self._levels[-1])
        self._places = np.empty_like(self._suffixes)
        self._places[self._suffixes] = np.arange(len(symbols))

    def longest_match(self, positions: np.ndarray) -> np.ndarray:
        """Return the length of each position's longest match elsewhere. Lengths >= ``depth`` are lower bounds."""
        ranks = self._places[positions]
        predecessors, successors = (
            self._suffixes.take(ranks + step, mode="wrap") for step in (-1, 1)
        )
        return np.maximum(
            self._common_prefix(positions, predecessors),
            self._common_prefix(positions, successors),
        )

    def _common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for level, ranks in reversed(list(enumerate(self._levels))):
            length += (ranks[a + length] == ranks[b + length]) * (1 << level)
        return length


def factorize_greedily(
    index: ReferenceIndex, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Parse all ranges as a vectorised batch and return factor positions and lengths. Literals have length zero."""
    positions, lengths = [starts[:0]], [starts[:0]]
    while starts.size:
        match_lengths = index.longest_match(starts)
        positions.append(starts)
        lengths.append(match_lengths)
        starts = starts + np.maximum(match_lengths, 1)
        starts, ends = starts[starts < ends], ends[starts < ends]
    return np.concatenate(positions), np.concatenate(lengths)


def _find_duplicate_spans(min_words: int, block: pa.RecordBatch) -> tuple:
    # Build the reference from the block's segments, each terminated by a unique sentinel. Segments with duplicates
    # in the corpus are included twice so that they can match themselves.
    words = WordSpans(
        pa.concat_arrays(
            [block["text"], block["text"].filter(block["copies"].to_numpy() > 1)]
        )
    )
    encoded = words.strings().dictionary_encode()
    sentinels = len(encoded.dictionary) + np.arange(len(words.counts))
    index = ReferenceIndex(
        np.insert(encoded.indices.to_numpy(), words.firsts[1:], sentinels), min_words
    )
    segment_starts = (words.firsts + np.arange(len(words.firsts)))[: len(block)]
    last_window_starts = segment_starts + words.counts[: len(block)] - min_words
    segment_ids = counts_to_run_ids(words.counts + 1)

    starts, lengths = factorize_greedily(index, segment_starts, last_window_starts + 1)
    first_crossing = np.maximum(starts, starts + lengths - min_words) + 1
    last_crossing = np.minimum(
        starts + lengths - 1, last_window_starts[segment_ids[starts]]
    )
    crossing_starts = concat_ranges(
        first_crossing, np.maximum(last_crossing - first_crossing + 1, 0)
    )
    starts, lengths = np.concatenate([starts, crossing_starts]), np.concatenate(
        [lengths, index.longest_match(crossing_starts)]
    )

    is_duplicate = lengths >= min_words
    start_counts, end_counts = (
        np.bincount(positions[is_duplicate], minlength=len(segment_ids))
        for positions in (starts, starts + lengths)
    )
    span_starts, span_ends = (
        np.flatnonzero(np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False))
        .reshape(-1, 2)
        .T
    )
    rows = segment_ids[span_starts]
    return (
        block["fingerprint"].take(rows),
        span_starts - segment_starts[rows],
        span_ends - segment_starts[rows],
    )
