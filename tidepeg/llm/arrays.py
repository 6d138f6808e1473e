"""NumPy building blocks for work inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def mix64_scalar(value: int) -> int:
    """``mix`` for a single integer, taken modulo 2**64."""
    value %= 2**64
    value = (value ^ (value >> 30)) * _MIX_MULTIPLIERS[0] % 2**64
    value = (value ^ (value >> 27)) * _MIX_MULTIPLIERS[1] % 2**64
    return value ^ (value >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_ids(counts: np.ndarray) -> np.ndarray:
    """The run that each element belongs to, for consecutive runs of these lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """The integers from each start on, so many of each, in one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that agree in all columns starts, followed by the number of rows."""
    new = np.ones(len(columns[0]) + 1, bool)
    new[1:-1] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.flatnonzero(new)


def chunks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` each, except where one element alone weighs more."""
    offsets = counts_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an array of strings and the offset of each string in them. A null is empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """The strings between consecutive offsets into UTF-8 bytes."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_code_points(text: str) -> np.ndarray:
    """The code points of a text."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class IntHashTable:
    """A fixed map between 64-bit integers that looks up a whole array at a time, by linear probing."""

    _FREE = np.iinfo(np.int64).min

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: int):
        self._bits = len(keys).bit_length() + 2
        order = np.argsort(self._home(keys))
        slots = assign_probe_slots(self._home(keys[order]))
        size = (1 << self._bits) + len(keys) + 1
        self._keys = np.full(size, self._FREE)
        self._values = np.full(size, default, np.int64)
        self._keys[slots], self._values[slots] = keys[order], values[order]

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * GOLDEN_GAMMA) >> (64 - self._bits)).view(
            np.int64
        )

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots = self._home(keys)
        found = self._keys[slots]
        pending = np.flatnonzero((found != keys) & (found != self._FREE))
        while pending.size:
            slots[pending] += 1
            found = self._keys[slots[pending]]
            pending = pending[(found != keys[pending]) & (found != self._FREE)]
        return self._values[slots]


def assign_probe_slots(homes: np.ndarray) -> np.ndarray:
    """Where entries with these ascending home slots end up if each takes the first free slot from its home on."""
    index = np.arange(len(homes))
    return np.maximum.accumulate(homes - index) + index
