"""Encode text as token ids inside Spark tasks, using a ``tokenizers`` definition."""

import os
import re
from array import array
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidepeg.llm.arrays import to_byte_buffer
from tidepeg.llm.words import WordCache, WordSpans

# Plain words: Latin or Cyrillic letters, then optional punctuation that cannot start a contraction or special token.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(0x130), *range(0x400, 0x460)])))
_PUNCTUATION = '.,;:!?"()*#$%&-'
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")

# Per-word encoding is enabled only if it produces the same ids as full-text encoding on this sample.
_PROBE_TEXT = (
    f" One word,\tand  2 more.\r\n\n's\x0b(last) {_LETTERS}{_PUNCTUATION} !\x0c"
)


class TokenIdEncoder:
    """Encodes each text as token ids, without adding special tokens, and appends ``end_id``.

    Tokenizers that discard whitespace encode words independently, so their output is cached per distinct word.
    """

    def __init__(self, definition: str, end_id: int):
        self._definition = definition
        self._end_id = end_id

    def __call__(self, texts: pa.StringArray) -> list[np.ndarray]:
        if self._word_cache:
            words = WordSpans(texts)
            encoded = self._word_cache(words.strings())
            ends = words.firsts[1:]
        else:
            encoded = _in_full(self._tokenizer, texts.to_pylist())
            ends = np.arange(1, len(texts) + 1)
        data, offsets = to_byte_buffer(encoded)
        ends = offsets[ends] // 4
        return np.split(
            np.insert(data.view("<u4"), ends, self._end_id),
            ends[:-1] + np.arange(1, len(ends)),
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each Spark task gets one core, so extra threads would only add contention.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> WordCache | None:
        if not (self._tokenizer.normalizer and self._tokenizer.pre_tokenizer):
            return None
        encoder = _WordEncoder(self._tokenizer)
        (expected,) = _in_full(self._tokenizer, [_PROBE_TEXT]).to_pylist()
        return (
            WordCache(encoder)
            if b"".join(encoder(_PROBE_TEXT.split()).to_pylist()) == expected
            else None
        )


class _WordEncoder:
    """Encodes individual words.

    As a fast path, the letters of plain words are normalised with a lookup table and passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer):
        def normalise_letter(letter: str) -> str:
            parts = tokenizer.pre_tokenizer.pre_tokenize_str(
                tokenizer.normalizer.normalize_str(letter)
            )
            return "".join(part for part, _ in parts)

        self._spellings = {ord(letter): normalise_letter(letter) for letter in _LETTERS}
        self._by_model = WordCache(partial(_by_model, tokenizer))
        self._in_full = WordCache(partial(_in_full, tokenizer))

    def __call__(self, words: list[str]) -> pa.Array:
        letters, remainders = [], []
        for word in words:
            plain_match = _PLAIN_WORD_PATTERN.fullmatch(word)
            letters.append(
                plain_match[1].translate(self._spellings) if plain_match else ""
            )
            remainders.append(plain_match[2] if plain_match else word)
        parts = self._by_model(pa.array(letters, pa.string())), self._in_full(
            pa.array(remainders, pa.string())
        )
        return pc.binary_join_element_wise(*parts, b"")


def _by_model(tokenizer: Tokenizer, spelled: list[str]) -> pa.Array:
    tokenised = map(tokenizer.model.tokenize, spelled)
    return pa.array(
        [array("I", [token.id for token in tokens]).tobytes() for tokens in tokenised],
        pa.binary(),
    )


def _in_full(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts
    )
    return pa.array(
        [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
    )
