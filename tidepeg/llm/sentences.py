"""Bag-of-words sentence representation, with normalisation of common word obfuscations."""

import re
import unicodedata

import numpy as np
import pyarrow as pa

from tidepeg.llm.arrays import counts_to_run_ids, find_run_offsets
from tidepeg.llm.words import WordSpans, extract_substrings

_NOT_A_LETTER = re.compile(r"[\W\d_]+")


def bare(word: str) -> str:
    """Apply NFKC normalisation to a word, lowercase it and remove non-letter characters."""
    word = unicodedata.normalize("NFKC", word).lower()
    return word if word.isalpha() else _NOT_A_LETTER.sub("", word)


class Sentences:
    """A batch of texts split into sentences, with ``words`` stored as indices into the ``distinct`` vocabulary.

    Sentence ``i`` starts at word ``offsets[i]``, and text ``j`` starts at sentence ``firsts[j]``. A sentence ends
    at a full stop, question mark, exclamation mark or end of line. Three or more consecutive single-character
    tokens are treated as one word spelled with spaces.
    """

    def __init__(self, texts: pa.StringArray):
        words = WordSpans(texts)
        data = np.append(words.data, np.uint8(0))
        starts = words.starts
        ends = words.ends
        is_last_word = words.remaining() == 1

        ends_sentence = np.isin(data[ends - 1], list(b".?!"))
        has_punctuation = ends_sentence | (data[ends - 1] == ord(","))
        is_single_char = ends - starts - has_punctuation == np.searchsorted(
            [0, 0xC0, 0xE0, 0xF0], data[starts], "right"
        )
        is_char_pair = np.concatenate(
            [
                [False],
                is_single_char[:-1]
                & is_single_char[1:]
                & ~(is_last_word | has_punctuation)[:-1],
                [False, False],
            ]
        )
        merge_with_next = (is_char_pair[1:-1] & (is_char_pair[:-2] | is_char_pair[2:]))[
            : len(starts)
        ]
        starts = starts[~np.roll(merge_with_next, 1)]
        ends_sentence = (ends_sentence | is_last_word | (data[ends] == ord("\n")))[
            ~merge_with_next
        ]

        encoded = extract_substrings(
            data, starts, ends[~merge_with_next]
        ).dictionary_encode()
        self.distinct = encoded.dictionary
        self.words = encoded.indices.to_numpy()
        self.offsets = np.append(0, np.flatnonzero(ends_sentence) + 1)
        self.firsts = np.searchsorted(starts[self.offsets[:-1]], words.text_offsets)

    def word_set(self, sentence_index: int) -> list[int]:
        """Return a sentence's distinct word indices in first-occurrence order, which is independent of the batch."""
        return list(
            dict.fromkeys(
                self.words[
                    self.offsets[sentence_index] : self.offsets[sentence_index + 1]
                ].tolist()
            )
        )

    def word_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, word index) pairs as two parallel arrays."""
        pairs = np.sort(counts_to_run_ids(np.diff(self.offsets)) << 32 | self.words)
        pairs = pairs[find_run_offsets(pairs)[:-1]]
        return pairs >> 32, pairs & 0xFFFFFFFF
