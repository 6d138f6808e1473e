"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words, and its Nystroem approximation."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa

from tidepeg.llm.arrays import (
    GOLDEN_GAMMA,
    IntHashTable,
    chunks,
    to_code_points,
    mix64,
    counts_to_offsets,
    counts_to_run_ids,
    concat_ranges,
    find_run_offsets,
)

# Each subsequence occurrence is packed into one sortable integer: word index, subsequence hash and gap length.
_GAP_BITS, _CODE_BITS = 4, 44
_LETTERS_PER_BATCH = 1 << 12
_MAX_WORD_LENGTH = 96

# Suffix that marks a stem. A stem has no end-of-word marker, so it is similar to every word that starts with it.
OPEN_END = "-"


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters, including word boundary markers.

    A subsequence has weight ``decay ** gap``, where ``gap`` is the fewest characters skipped by any occurrence, up
    to ``max_gap``. The kernel is raised to the power ``degree`` to suppress chance matches.
    """

    length: int = 3
    max_gap: int = 5
    decay: float = 0.9
    degree: int = 5

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features as (word index, subsequence hash, weight) arrays. Supports up to 65,536 words."""
        padded_words = [f"^{word}$".removesuffix(f"{OPEN_END}$") for word in words]
        char_hashes = mix64(to_code_points("".join(padded_words)).astype(np.uint64))
        lengths = np.fromiter(map(len, padded_words), np.int64, len(padded_words))
        word_indices = counts_to_run_ids(lengths)
        remaining_chars = counts_to_offsets(lengths)[word_indices + 1] - np.arange(
            len(char_hashes)
        )
        occurrences = []
        for offsets in combinations(
            range(1, self.length + self.max_gap), self.length - 1
        ):
            starts = np.flatnonzero(remaining_chars > offsets[-1])
            hashes = char_hashes[starts]
            for offset in offsets:
                hashes = hashes * GOLDEN_GAMMA + char_hashes[starts + offset]
            entries = word_indices[starts].view(np.uint64) << _CODE_BITS | hashes >> (
                64 - _CODE_BITS
            )
            occurrences.append(entries << _GAP_BITS | offsets[-1] - len(offsets))
        occurrences = np.sort(np.concatenate(occurrences))
        run_starts = find_run_offsets(occurrences >> _GAP_BITS)[:-1]
        gaps = (occurrences[run_starts] & (1 << _GAP_BITS) - 1).view(np.int64)
        entries = (occurrences[run_starts] >> _GAP_BITS).view(np.int64)
        return (
            entries >> _CODE_BITS,
            entries & (1 << _CODE_BITS) - 1,
            (self.decay ** np.arange(self.max_gap + 1))[gaps],
        )


class Landmarks:
    """Landmark words that span the Nystroem feature space, with an inverted index of their subsequences."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        rows, hashes, weights = kernel.features(words)
        order = np.argsort(hashes, kind="stable")
        self._columns = rows[order]
        self._weights = (weights / np.bincount(rows, weights**2)[rows])[order]
        run_offsets = find_run_offsets(hashes[order])
        self._runs = np.append(run_offsets, run_offsets[-1])
        self._run_of = IntHashTable(
            hashes[order][run_offsets[:-1]],
            np.arange(len(run_offsets) - 1),
            len(run_offsets) - 1,
        )

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in batches of rows.

        Values are normalised by the landmark's self-similarity but not the word's, so a word containing a landmark
        scores close to 1 regardless of padding. Overlong words take the maximum over their overlapping substrings.
        """
        lengths = np.array([len(word) + 2 for word in words])
        for batch in chunks(
            np.where(lengths > _MAX_WORD_LENGTH, _LETTERS_PER_BATCH, lengths),
            _LETTERS_PER_BATCH,
        ):
            if lengths[batch.start] > _MAX_WORD_LENGTH:
                word, stride = words[batch.start], _MAX_WORD_LENGTH // 4
                substrings = [
                    word[start : start + 2 * stride]
                    for start in range(0, len(word) - stride, stride)
                ]
                yield reduce(
                    np.maximum,
                    (
                        scores.max(axis=0, keepdims=True)
                        for scores in self.similarities(substrings)
                    ),
                )
            else:
                yield self._kernel_rows(words[batch])

    def _kernel_rows(self, words: Sequence[str]) -> np.ndarray:
        rows, hashes, weights = self.kernel.features(words)
        run_ids = self._run_of[hashes]
        match_counts = self._runs[run_ids + 1] - self._runs[run_ids]
        postings = concat_ranges(self._runs[run_ids], match_counts)
        flat_indices = np.repeat(rows * len(self.words), match_counts)
        terms = np.repeat(weights, match_counts)
        flat_indices += self._columns[postings]
        terms *= self._weights[postings]
        dot_products = np.bincount(
            flat_indices, terms, len(words) * len(self.words)
        ).reshape(len(words), len(self.words))
        scores = dot_products.astype(float)
        for _ in range(1, self.kernel.degree):
            scores *= dot_products
        return scores

    def sentence_similarities(self, sentences: Sequence[Sequence[str]]) -> np.ndarray:
        """Return the sentence-by-landmark kernel matrix, summing over the words of each sentence."""
        sentence_indices = counts_to_run_ids(
            np.array([len(words) for words in sentences], np.int64)
        )
        sums = np.zeros((len(sentences), len(self.words)))
        offset = 0
        for scores in self.similarities(
            [word for words in sentences for word in words]
        ):
            rows = sentence_indices[offset : offset + len(scores)]
            run_starts = find_run_offsets(rows)[:-1]
            sums[rows[run_starts]] += np.add.reduceat(scores, run_starts)
            offset += len(scores)
        return sums

    def weighted_similarities(
        self, weights: np.ndarray, words: Sequence[str]
    ) -> pa.Array:
        """Return the weighted sum of each word's landmark similarities."""
        return pa.chunked_array(
            [scores @ weights for scores in self.similarities(words)], pa.float64()
        ).combine_chunks()

    def whitening(self) -> np.ndarray:
        """Return the inverse square root of the normalised landmark Gram matrix, mapping similarities to features."""
        kernel_matrix = np.concatenate(list(self.similarities(self.words)))
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.sqrt(kernel_matrix * kernel_matrix.T)
        )
        above_tolerance = eigenvalues > 1e-8
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
