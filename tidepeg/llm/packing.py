"""Hierarchical multi-length packing of tokenised documents into training sequences (based on Yao et al., 2025).

Documents are hash-partitioned into pools of a few megabytes, and each pool is packed independently. Each piece of
a document is assigned to the smallest context size (tier) that fits it. Tiers are packed from largest to smallest,
and the remaining space in their windows is filled with pieces from smaller tiers. A piece is split only when no
whole piece fits, so every window in a pool except the last is exactly full. Windows with the same tier and similar
attention cost are then grouped into training steps.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tidepeg.llm.documents import (
    DEFAULT_COLUMNS,
    DOCUMENT_KEY,
    DocumentColumns,
    from_internal_id,
)
from tidepeg.llm.tasks import map_batches, iter_row_slices
from tidepeg.llm.token_ids import TokenIdEncoder

# Maximum number of candidates to try when searching for two whole pieces that exactly fill a gap.
_PAIR_ATTEMPTS = 256
# Sequence and step ids are numbered per pool, with the pool id in the high bits.
_POOL_SHIFT = 32
# Fixed per-document overhead, so that empty documents also count towards the pool size.
_DOCUMENT_BYTES = 64
_SLICE_BYTES = 4 << 20

_PIECE_SCHEMA = (
    "id long, start long, length long, doc_tokens long, sequence_id long, offset long, tier int, step long,"
    " ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings: ascending context sizes, tokens per step across all devices, and target pool size."""

    tiers: Sequence[int] = (1024, 2048, 4096)
    step_tokens: int = 32_768
    pool_bytes: int = 4 << 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.tiers or any(
            a >= b for a, b in pairwise([0, *self.tiers, self.step_tokens + 1])
        ):
            raise ValueError(
                "tiers must be positive, ascending and at most step_tokens."
            )


class Piece(NamedTuple):
    """A contiguous range of tokens from one document in a pool."""

    length: int
    document: int
    start: int


class ContextWindow(NamedTuple):
    """A sequence of at most ``tier`` tokens."""

    tier: int
    pieces: list[Piece]

    def attention_cost(self) -> int:
        """Return the number of attending token pairs when attention between pieces is masked."""
        return sum(piece.length**2 for piece in self.pieces)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    columns: DocumentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Tokenise and pack all documents, appending ``end_id`` to each, and return one row per piece.

    Each row has the document id, the piece's ``start`` and ``length`` within the document's ``doc_tokens``, its
    token ``ids`` as little-endian 32-bit integers, its ``offset`` in the sequence, and that sequence's
    ``sequence_id``, ``tier`` and ``step``. The result is independent of the input partitioning.

    A null or empty text produces only the end id, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Empty input produces no pieces. Other columns are ignored.
    """
    texts_df = columns.keyed(docs)
    total_bytes = (
        texts_df.agg(F.sum(octet_length("text") + _DOCUMENT_BYTES)).first()[0] or 1
    )
    pool_id = pmod(
        xxhash64(lit(packing.seed), *DOCUMENT_KEY),
        lit(math.ceil(total_bytes / packing.pool_bytes)),
    )
    pooled_df = (
        texts_df.withColumn("pool", pool_id)
        .repartition("pool")
        .sortWithinPartitions("pool", *DOCUMENT_KEY)
    )
    tokenizer = TokenIdEncoder(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    pieces_df = map_batches(
        pooled_df.select("pool", "id", make_valid_utf8("text").alias("text")),
        partial(_pack_pools, tokenizer, packing),
        _PIECE_SCHEMA,
    )
    return pieces_df.select(
        from_internal_id("id").alias(columns.id), *pieces_df.columns[1:]
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the piece ``offsets`` needed for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences_df = pieces_df.groupBy("sequence_id", "tier", "step").agg(sorted_pieces)
    return sequences_df.withColumns(
        {"ids": token_ids, "offsets": col("parts.offset")}
    ).drop("parts")


def fill_windows(lengths: Iterable[int], tiers: Sequence[int]) -> list[ContextWindow]:
    """Pack documents of the given lengths into windows, starting each with the longest remaining piece.

    A window starts at the tier of its first piece and is promoted to the next tier if no whole piece fits the
    remaining space. Pieces are split to fit only in the largest tier.
    """
    pending = sorted(
        Piece(min(tiers[-1], length - start), doc_index, start)
        for doc_index, length in enumerate(lengths)
        for start in range(0, length, tiers[-1])
    )
    windows = []
    while pending:
        pieces = [pending.pop()]
        used_tokens = pieces[0].length
        for tier in tiers[bisect_left(tiers, used_tokens) :]:
            while (
                pending
                and used_tokens < tier
                and (used_tokens + pending[0].length <= tier or tier == tiers[-1])
            ):
                pieces.append(_take_filler(pending, tier - used_tokens))
                used_tokens += pieces[-1].length
            if used_tokens == tier or not pending:
                break
        windows.append(ContextWindow(tier, pieces))
    return windows


def group_windows_by_step(
    windows: Iterable[ContextWindow], step_tokens: int
) -> Iterator[list[ContextWindow]]:
    """Yield same-tier groups of up to ``step_tokens`` tokens, with similar attention cost to balance device load."""
    sorted_windows = sorted(
        windows, key=lambda window: (window.tier, window.attention_cost()), reverse=True
    )
    for tier, tier_windows in groupby(sorted_windows, attrgetter("tier")):
        tier_windows, group_size = list(tier_windows), step_tokens // tier
        yield from (
            tier_windows[start : start + group_size]
            for start in range(0, len(tier_windows), group_size)
        )


def _take_filler(pending: list[Piece], gap: int) -> Piece:
    """Pop the best-fitting piece for a gap from the sorted list. If none fits, split the shortest piece."""
    num_fitting = bisect_left(pending, (gap + 1,))
    if not num_fitting:
        length, doc_index, start = pending.pop(0)
        insort(pending, Piece(length - gap, doc_index, start + gap))
        return Piece(gap, doc_index, start)
    if pending[num_fitting - 1].length < gap:
        num_candidates = bisect_left(pending, (gap - pending[0].length + 1,))
        for index in reversed(
            range(max(0, num_candidates - _PAIR_ATTEMPTS), num_candidates)
        ):
            remaining_gap = gap - pending[index].length
            complement_index = bisect_left(pending, (remaining_gap,))
            if (
                complement_index < index
                and pending[complement_index].length == remaining_gap
            ):
                return pending.pop(index)
    return pending.pop(num_fitting - 1)


class _Document(NamedTuple):
    pool: int
    id: int
    ids: np.ndarray


def _pack_pools(
    tokenizer: TokenIdEncoder, packing: PackingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[Iterable]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_row_slices(batch["text"], _SLICE_BYTES)
    )
    documents = (
        _Document(*fields)
        for chunk in chunks
        for fields in zip(
            chunk["pool"].to_pylist(),
            chunk["id"].to_pylist(),
            tokenizer(chunk["text"]),
            strict=True,
        )
    )
    for pool_id, pool_documents in groupby(documents, attrgetter("pool")):
        sequence_id = step = pool_id << _POOL_SHIFT
        for subpool in _split_pool(pool_documents, 2 * packing.pool_bytes):
            rows = []
            windows = fill_windows(
                (len(document.ids) for document in subpool), packing.tiers
            )
            for group in group_windows_by_step(windows, packing.step_tokens):
                for window in group:
                    rows += _iter_piece_rows(window, subpool, sequence_id, step)
                    sequence_id += 1
                step += 1
            yield map(list, zip(*rows, strict=True))


def _split_pool(
    documents: Iterable[_Document], token_threshold: int
) -> Iterator[list[_Document]]:
    """Yield a pool as one list, or as several if skew from duplicate rows has made it too large."""
    subpool, size = [], 0
    for document in documents:
        if size >= token_threshold:
            yield subpool
            subpool, size = [], 0
        subpool.append(document)
        size += len(document.ids) + _DOCUMENT_BYTES
    yield subpool


def _iter_piece_rows(
    window: ContextWindow, documents: list[_Document], sequence_id: int, step: int
) -> Iterator[tuple]:
    offset = 0
    for length, doc_index, start in window.pieces:
        _, doc_id, token_ids = documents[doc_index]
        token_bytes = token_ids[start : start + length].tobytes()
        yield doc_id, start, length, len(
            token_ids
        ), sequence_id, offset, window.tier, step, token_bytes
        offset += length
