"""Word splitting and hashing for text batches. Words are delimited by ASCII whitespace (0x20 and 0x09-0x0D)."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

from tidepeg.llm.arrays import (
    GOLDEN_GAMMA,
    to_byte_buffer,
    mix64,
    counts_to_offsets,
    concat_ranges,
    to_string_array,
)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. The pattern skips single spaces for speed."""
    return regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


class WordSpans:
    """Byte ranges (``starts`` to ``ends``) of all words. ``firsts[i]`` is the index of text ``i``'s first word."""

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = to_byte_buffer(texts)
        is_space = (self.data == 0x20) | (self.data - 0x09 <= 0x0D - 0x09)
        space_before = np.concatenate([[True], is_space])
        space_after = np.concatenate([is_space, [True]])
        is_boundary = space_before != space_after
        is_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(is_boundary & ~space_after)
        self.ends = np.flatnonzero(is_boundary & ~space_before)
        self.firsts = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.firsts)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.firsts[1:], self.counts) - np.arange(len(self.starts))

    def strings(self) -> pa.StringArray:
        """Return all words as a flat string array."""
        return extract_substrings(self.data, self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte blocks."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        block_offsets = 8 * concat_ranges(0, block_counts)
        bytes_left = (np.repeat(lengths, block_counts) - block_offsets).view(np.uint64)
        u64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.concatenate([self.data, np.zeros(8, np.uint8)]),
            strides=(1,),
        )
        blocks = u64_view[np.repeat(self.starts, block_counts) + block_offsets] << (
            64 - 8 * np.minimum(bytes_left, 8)
        )
        return np.add.reduceat(
            mix64(blocks + bytes_left * GOLDEN_GAMMA),
            counts_to_offsets(block_counts)[:-1],
        )

    def gram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the word n-gram starting at each word, truncated at the end of its text."""
        positions = np.arange(len(self.starts)) + n * np.repeat(
            np.arange(len(self.counts)), self.counts
        )
        padded_hashes = np.zeros(len(positions) + n * len(self.counts), np.uint64)
        padded_hashes[positions] = self.hashes()
        ngram_hashes = padded_hashes.copy()
        for offset in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes[:-offset] += padded_hashes[offset:]
        return mix64(ngram_hashes[positions])


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.StringArray:
    """Extract the strings at the given byte ranges, which must be ascending and non-overlapping."""
    bounds = np.append(np.column_stack([starts, ends]), len(data))
    return to_string_array(data, bounds).take(np.arange(0, 2 * len(starts), 2))


class WordCache:
    """Caches the results of an expensive per-word function within a task. The cache is cleared when full."""

    def __init__(self, func: Callable[[list[str]], pa.Array], capacity: int = 600_000):
        self._function, self._capacity = func, capacity
        self._words = pa.array([], pa.string())
        self._values = func([])

    def __call__(self, words: pa.StringArray) -> pa.Array:
        # Encode cached words first so their dictionary indices stay stable.
        num_cached = len(self._words) if len(self._words) < self._capacity else 0
        encoded = pa.concat_arrays(
            [self._words[:num_cached], words]
        ).dictionary_encode()
        new_values = self._function(
            encoded.dictionary[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        self._words, self._values = encoded.dictionary, pa.concat_arrays(
            [self._values[:num_cached], new_values]
        )
        return self._values.take(encoded.indices[num_cached:])
