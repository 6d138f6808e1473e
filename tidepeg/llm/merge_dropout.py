"""SentencePiece encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

A text starts as single characters. Every adjacent pair that forms a piece is a merge candidate in a priority queue,
ordered by piece score and then by position. The best candidate is popped and merged, unless it is dropped based on a
hash of the seed, document, position and piece. Each merge enqueues the new adjacent pairs. A word's segmentation
therefore varies across positions and epochs, but is deterministic across task retries.

No merge can join two characters that are never adjacent in a piece, so a text splits into short segments with
independent queues. A task vectorises across these segments, storing each queue as a matrix column.
"""

import heapq
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from tidepeg.llm.arrays import (
    IntHashTable,
    to_byte_buffer,
    to_code_points,
    mix64,
    mix64_scalar,
    counts_to_offsets,
)
from tidepeg.llm.documents import DEFAULT_COLUMNS, DocumentColumns, quoted_col
from tidepeg.llm.tasks import sliced_udf

# The marker that SentencePiece uses for a space.
_SPACE_MARK = "▁"

# A candidate is bit-packed into one integer that sorts by priority: piece rank, position in the segment, piece id.
_PLACE_SHIFT, _RANK_SHIFT = 20, 40
_PIECE = (1 << _PLACE_SHIFT) - 1
_PLACE_AND_PIECE = (1 << _RANK_SHIFT) - 1
# Sentinels for pairs that form no piece: characters adjacent within a longer piece, and all other pairs.
_NO_MERGE, _APART = 1 << 61, 1 << 62
# Sentinel symbols: a character that needs byte fallback, the end of a text, and a position consumed by a merge.
_BYTES = _PIECE
_END = _PIECE - 1
_MERGED = _PIECE - 2

# Length buckets for batching segments. Longer segments are rare and fall back to one heap each.
_SEGMENT_LENGTHS = (1, 4, 8, 16, 32)
_SLICE_BYTES = 1 << 18


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        vocab_ids = range(len(model))
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.prefix = " " if model.normalize("a") != "a" else ""
        probe = " ａ  b\n"
        if (
            model.unk_id() in self.byte_ids
            or model.normalize(probe).replace(_SPACE_MARK, " ") != self.prefix + probe
        ):
            raise ValueError(
                "The model cannot be decoded without loss: it normalises text or has no byte fallback."
            )

        regular_ids = (
            i
            for i in vocab_ids
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        )
        vocab = {
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }
        ranks = np.unique(
            [-model.get_score(piece_id) for piece_id in vocab_ids], return_inverse=True
        )[1].tolist()
        pairs = {
            (vocab[a], vocab[b]): _NO_MERGE
            for piece in vocab
            for a, b in pairwise(piece)
            if a in vocab and b in vocab
        }
        for piece, piece_id in vocab.items():
            for a, b in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if a in vocab and b in vocab:
                    pairs[vocab[a], vocab[b]] = (
                        ranks[piece_id] << _RANK_SHIFT | piece_id
                    )
        self._pairs = IntHashTable(
            _pair_keys(*np.array(list(pairs)).T), np.array(list(pairs.values())), _APART
        )

        code_point_to_id = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        self._characters = np.full(max(code_point_to_id) + 2, _BYTES)
        self._characters[list(code_point_to_id)] = list(code_point_to_id.values())
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in vocab_ids], pa.large_binary()
        )

    def symbols(self, code_points: np.ndarray) -> np.ndarray:
        """Look up the piece id of each code point."""
        return self._characters.take(code_points, mode="clip")

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge candidate for each pair of adjacent symbols."""
        return self._pairs[_pair_keys(left, right)]


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    columns: DocumentColumns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Encode each full text into piece ``ids``, overwriting any column of that name. Use the epoch as the ``seed``.

    Without dropout the ids match SentencePiece's, except that a literal space marker is encoded as bytes so that it
    round-trips. A null text gives null and an empty text gives an empty array. Rows with the same id (including
    null) and the same text get the same ids. Empty input gives empty output.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout is a probability.")
    encode_udf = sliced_udf(
        partial(_encode, model, dropout), "array<int>", _SLICE_BYTES
    )
    return docs.withColumn(
        "ids",
        encode_udf(
            make_valid_utf8(quoted_col(columns.text)),
            xxhash64(lit(seed), quoted_col(columns.id)),
        ),
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of piece ids to text. Control ids and null ids are skipped, and a null array gives null."""
    return sliced_udf(partial(_decode, model), "binary")(ids).cast("string")


class _BpeMerger:
    """Applies BPE merges in place. A merged symbol is stored at the position of its first character."""

    def __init__(
        self, model: PieceModel, symbols: np.ndarray, salts: np.ndarray, dropout: float
    ):
        self._model = model
        self._symbols = symbols
        self._salts = salts
        self._skipped_below = round(dropout * 2**53)
        self._next = np.arange(1, len(symbols) + 1)
        self._previous = np.arange(-1, len(symbols) - 1)

    def run(self) -> None:
        candidates = np.append(
            self._model.candidates(self._symbols[:-1], self._symbols[1:]), _APART
        )
        ends = np.flatnonzero(candidates == _APART) + 1
        lengths = np.diff(ends, prepend=0)
        for lower_bound, upper_bound in pairwise(_SEGMENT_LENGTHS):
            batch = np.flatnonzero((lengths > lower_bound) & (lengths <= upper_bound))
            starts = ends[batch] - lengths[batch]
            offsets = np.arange(upper_bound)[:, None]
            self._side_by_side(
                starts,
                candidates[np.minimum(starts + offsets, ends[batch] - 1)]
                | offsets << _PLACE_SHIFT,
            )
        for segment in np.flatnonzero(lengths > _SEGMENT_LENGTHS[-1]):
            self._from_heap(ends[segment] - lengths[segment], ends[segment])

    def _side_by_side(self, starts: np.ndarray, queues: np.ndarray) -> None:
        while (
            segments := np.flatnonzero((best := queues.min(axis=0)) < _NO_MERGE)
        ).size:
            offsets, piece_ids = np.divmod(
                best[segments] & _PLACE_AND_PIECE, 1 << _PLACE_SHIFT
            )
            queues[offsets, segments] = _NO_MERGE
            left_pos = starts[segments] + offsets
            accepted = np.flatnonzero(self._taken(left_pos, piece_ids))
            segments = segments[accepted]
            left_pos = left_pos[accepted]
            segment_starts = starts[segments]
            queues[
                self._merge(left_pos, piece_ids[accepted]) - segment_starts, segments
            ] = _NO_MERGE
            queues[left_pos - segment_starts, segments] = (
                self._candidates_at(left_pos)
                | (left_pos - segment_starts) << _PLACE_SHIFT
            )
            non_initial = np.flatnonzero(left_pos > segment_starts)
            prev_pos = self._previous[left_pos[non_initial]]
            offsets = prev_pos - segment_starts[non_initial]
            queues[offsets, segments[non_initial]] = (
                self._candidates_at(prev_pos) | offsets << _PLACE_SHIFT
            )

    def _from_heap(self, start: int, stop: int) -> None:
        @cache
        def get_candidate(left: int, right: int) -> int:
            return self._model.candidates(np.array([left]), np.array([right])).item()

        def push_candidate(left: int) -> None:
            candidates[left] = get_candidate(symbols[left], symbols[next_pos[left]])
            if candidates[left] < _NO_MERGE:
                heapq.heappush(
                    heap, (candidates[left] >> _RANK_SHIFT, left, candidates[left])
                )

        symbols = [*self._symbols[start:stop].tolist(), _END]
        salts = self._salts[start:stop].tolist()
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        candidates, heap = [_NO_MERGE] * len(symbols), []
        for left in range(stop - start):
            push_candidate(left)
        while heap:
            _, left, merge = heapq.heappop(heap)
            if (
                candidates[left] == merge
                and mix64_scalar(salts[left] + (merge & _PIECE)) >> 11
                >= self._skipped_below
            ):
                right = next_pos[left]
                symbols[left], symbols[right], candidates[right] = (
                    merge & _PIECE,
                    _MERGED,
                    _NO_MERGE,
                )
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(left)
                if left:
                    push_candidate(prev_pos[left])
        self._symbols[start:stop] = symbols[:-1]

    def _taken(self, left_pos: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        return (
            mix64((self._salts[left_pos] + piece_ids).view(np.uint64)) >> 11
            >= self._skipped_below
        )

    def _merge(self, left_pos: np.ndarray, piece_ids: np.ndarray) -> np.ndarray:
        right_pos = self._next[left_pos]
        next_pos = self._next[right_pos]
        self._symbols[left_pos], self._symbols[right_pos] = piece_ids, _MERGED
        self._next[left_pos], self._previous[next_pos] = next_pos, left_pos
        return right_pos

    def _candidates_at(self, left_pos: np.ndarray) -> np.ndarray:
        return self._model.candidates(
            self._symbols[left_pos], self._symbols[self._next[left_pos]]
        )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << _PLACE_SHIFT | right


def _encode(
    model: PieceModel, dropout: float, texts: pa.StringArray, keys: pa.Array
) -> pa.ListArray:
    terminated_texts = [
        model.prefix + text + "\0" if text else "\0" for text in texts.to_pylist()
    ]
    code_points = to_code_points("".join(terminated_texts))
    lengths = np.array([len(text) for text in terminated_texts])
    offsets = counts_to_offsets(lengths)
    symbols = model.symbols(code_points)
    symbols[offsets[1:] - 1] = _END
    salts = np.repeat(keys.to_numpy() - (offsets[:-1] << _PLACE_SHIFT), lengths)
    _BpeMerger(
        model, symbols, salts + (np.arange(len(symbols)) << _PLACE_SHIFT), dropout
    ).run()

    piece_positions = np.flatnonzero((symbols != _MERGED) & (symbols != _END))
    piece_ids = symbols[piece_positions]
    id_counts = np.ones(len(piece_positions), np.int64)
    oov_chars = code_points[piece_positions[piece_ids == _BYTES]]
    id_counts[piece_ids == _BYTES] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], oov_chars, "right"
    )
    ids = np.repeat(piece_ids.astype(np.int32), id_counts)
    ids[ids == _BYTES] = model.byte_ids[
        np.frombuffer(oov_chars.tobytes().decode("utf-32-le").encode(), np.uint8)
    ]
    return pa.ListArray.from_arrays(
        counts_to_offsets(id_counts)[np.searchsorted(piece_positions, offsets)],
        ids,
        mask=texts.is_null(),
    )


def _decode(model: PieceModel, ids: pa.ListArray) -> pa.Array:
    data, piece_offsets = to_byte_buffer(model.surfaces.take(ids.flatten()))
    text_offsets = piece_offsets[
        counts_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    ]
    texts = [
        data[start:stop].tobytes().removeprefix(model.prefix.encode())
        for start, stop in pairwise(text_offsets)
    ]
    return pa.array(
        texts, pa.binary(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )
