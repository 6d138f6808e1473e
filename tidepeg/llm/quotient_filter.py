"""A counting quotient filter (Pandey, Bender, Johnson and Patro, 2017) over 64-bit fingerprints."""

import struct
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from tidepeg.llm.arrays import assign_probe_slots, find_run_offsets

# Header fields: quotient bits, bytes per counter, number of slots.
_HEADER = struct.Struct("<BBQ")


@dataclass(frozen=True)
class CountingQuotientFilter:
    """An exact multiset of fingerprints.

    The high bits of a fingerprint (the quotient) determine its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run starting at or after that slot. ``occupied`` marks the
    quotients that have a run and ``run_ends`` marks the last slot of each run, so the n-th run belongs to the n-th
    occupied quotient. A slot with a count of zero is empty.
    """

    quotient_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray) -> Self:
        """Build the smallest filter for a non-empty array of unsigned fingerprints and their counts."""
        order = np.argsort(fingerprints, kind="stable")
        run_starts = find_run_offsets(fingerprints[order])[:-1]
        fingerprints = fingerprints[order][run_starts]
        counts = np.add.reduceat(counts[order], run_starts, dtype=np.uint64)

        quotient_bits = len(fingerprints).bit_length()
        quotients = (fingerprints >> (64 - quotient_bits)).view(np.int64)
        slots = assign_probe_slots(quotients)
        num_slots = slots[-1] + 1
        occupied = np.zeros(1 << quotient_bits, bool)
        run_ends = np.zeros(num_slots, bool)
        remainders = np.zeros(num_slots, np.uint64)
        counters = np.zeros(num_slots, np.min_scalar_type(counts.max()))
        occupied[quotients] = True
        run_ends[slots[find_run_offsets(quotients)[1:] - 1]] = True
        remainders[slots], counters[slots] = (
            fingerprints << quotient_bits >> quotient_bits,
            counts,
        )
        return cls(quotient_bits, occupied, run_ends, remainders, counters)

    @classmethod
    def merged(cls, filters: Iterable[Self]) -> Self:
        """Merge filters of any size, summing counts. Their entries are presorted, so the sort only merges runs."""
        return cls.of(
            *map(np.concatenate, zip(*(cqf.entries() for cqf in filters), strict=True))
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        slots = np.flatnonzero(self.counts)
        is_run_end = self.run_ends[slots]
        quotients = np.flatnonzero(self.occupied)[
            np.cumsum(is_run_end) - is_run_end
        ].view(np.uint64)
        return (
            quotients << (64 - self.quotient_bits) | self.remainders[slots],
            self.counts[slots],
        )

    def to_bytes(self) -> bytes:
        """Serialise the filter for a shuffle, bit-packing the flags and dropping the remainders' unused high bytes."""
        header = _HEADER.pack(
            self.quotient_bits, self.counts.itemsize, len(self.counts)
        )
        remainders = self.remainders.view(np.uint8).reshape(-1, 8)[
            :, : 8 - self.quotient_bits // 8
        ]
        flags = np.packbits(np.concatenate([self.run_ends, self.occupied]))
        return header + self.counts.tobytes() + remainders.tobytes() + flags.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialise a filter written by ``to_bytes``."""
        quotient_bits, counter_bytes, num_slots = _HEADER.unpack_from(data)
        remainder_bytes = 8 - quotient_bits // 8
        counts = np.frombuffer(data, f"u{counter_bytes}", num_slots, _HEADER.size)
        payload = np.frombuffer(data, np.uint8, offset=_HEADER.size + counts.nbytes)
        remainders = np.zeros((num_slots, 8), np.uint8)
        remainders[:, :remainder_bytes] = payload[
            : num_slots * remainder_bytes
        ].reshape(num_slots, remainder_bytes)
        flags = np.unpackbits(
            payload[num_slots * remainder_bytes :],
            count=num_slots + (1 << quotient_bits),
        ).view(bool)
        return cls(
            quotient_bits,
            flags[num_slots:],
            flags[:num_slots],
            remainders.view(np.uint64).ravel(),
            counts,
        )
