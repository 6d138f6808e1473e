import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns
from tests.support import rows
from tidepeg.llm.inputs import read_table, get_tokenizer_path
from tidepeg.llm.packing import (
    PackingConfig,
    assemble_sequences,
    fill_windows,
    pack_documents,
    group_windows_by_step,
)
from tidepeg.llm.queries import packed_sequences
from tidepeg.llm.token_ids import TokenIdEncoder

WORD_TOKENIZER = "word_bpe_49k.json"


def encode_texts(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@given(st.lists(st.integers(1, 200), max_size=60))
def test_every_token_is_packed_once_and_only_last_window_needs_padding(lengths):
    windows = fill_windows(lengths, (16, 32, 64))
    packed_tokens = [
        (doc, start + offset)
        for _, pieces in windows
        for length, doc, start in pieces
        for offset in range(length)
    ]
    assert sorted(packed_tokens) == [
        (doc, position)
        for doc, length in enumerate(lengths)
        for position in range(length)
    ]
    padding = [tier - sum(piece.length for piece in pieces) for tier, pieces in windows]
    assert not any(padding[:-1]) and min(padding, default=0) >= 0


def test_packing_uses_all_tiers_with_few_splits_and_balanced_steps():
    rng = random.Random(0)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.4, 1))) for _ in range(1500)]
    windows = fill_windows(lengths, (1024, 2048, 4096))
    assert {window.tier for window in windows} == {1024, 2048, 4096}
    assert any(tier == 4096 and pieces[-1].length < 1024 for tier, pieces in windows)
    assert sum(len(window.pieces) for window in windows) < 1.05 * len(lengths)
    steps = list(group_windows_by_step(windows, 32_768))
    assert all(len({window.tier for window in step}) == 1 for step in steps)
    straggler_cost = sum(
        len(step) * max(window.attention_cost() for window in step) for step in steps
    )
    assert straggler_cost < 1.1 * sum(window.attention_cost() for window in windows)


def test_per_word_encoding_matches_full_text_encoding_across_code_points():
    texts = [
        f"{char}a{char} b{char}{char}, c.{char} D{char}s"
        for char in map(chr, range(0x500))
    ]
    encoder = TokenIdEncoder(
        Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER)).to_str(), 2
    )
    assert encoder._word_cache
    assert [ids.tolist() for ids in encoder(pa.array(texts))] == encode_texts(
        WORD_TOKENIZER, texts
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(name):
    texts = [
        "",
        " ",
        "It's  ΟΔΟΣ e ́x y\u0085z\n12<|endoftext|>İ \x1c",
        "東京 \U0001f600 it's",
    ]
    encoder = TokenIdEncoder(Tokenizer.from_file(get_tokenizer_path(name)).to_str(), 2)
    assert [ids.tolist() for ids in encoder(pa.array(texts))] == encode_texts(
        name, texts
    )
    assert [ids.tolist() for ids in encoder(pa.array([""]))] == [[2]]


def test_sample_round_trips_through_contiguous_sequences(spark, sample_tables):
    docs = read_table(spark, sample_tables, "documents")
    config = PackingConfig(pool_bytes=1 << 20)
    pieces_df = pack_documents(docs, get_tokenizer_path(WORD_TOKENIZER), 2, config)
    actual = rows(pieces_df)
    tokens_by_doc = defaultdict(list)
    lengths_by_sequence = defaultdict(dict)
    for doc_id, start, length, _, sequence, offset, _, _, ids in actual:
        assert (start, 4 * length) == (len(tokens_by_doc[doc_id]), len(ids))
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
        lengths_by_sequence[sequence][offset] = length
    ids, texts = zip(*rows(docs, "doc_id", "text"), strict=True)
    assert tokens_by_doc == dict(
        zip(ids, encode_texts(WORD_TOKENIZER, texts), strict=True)
    )

    sequences = assemble_sequences(pieces_df).collect()
    for sequence in sequences:
        lengths = [
            length
            for _, length in sorted(lengths_by_sequence[sequence.sequence_id].items())
        ]
        assert [*sequence.offsets, len(sequence.ids) // 4] == list(
            accumulate(lengths, initial=0)
        )
    assert (
        sum(len(sequence.ids) != 4 * sequence.tier for sequence in sequences)
        <= 1 + len(sequences) / 80
    )
    assert (
        rows(
            pack_documents(
                docs.repartition(5), get_tokenizer_path(WORD_TOKENIZER), 2, config
            )
        )
        == actual
    )


def test_sample_pieces_have_correct_checksums_and_low_padding(spark, sample_tables):
    doc_ids, texts = zip(
        *rows(read_table(spark, sample_tables, "documents"), "doc_id", "text"),
        strict=True,
    )
    tokens_by_doc = dict(zip(doc_ids, encode_texts(WORD_TOKENIZER, texts), strict=True))
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, num_tokens, sequence_id, *_ in rows(
        packed_sequences(spark, sample_tables)
    ):
        assert (checksum, num_tokens) == (
            zlib.crc32(np.uint32(tokens_by_doc[doc_id][start : start + length])),
            len(tokens_by_doc[doc_id]),
        )
        sequence_lengths[sequence_id] += length
    padded_total = sum(
        length if length.bit_count() == 1 else 4096
        for length in sequence_lengths.values()
    )
    assert (
        max(sequence_lengths.values()) == 4096
        and padded_total < 1.01 * sequence_lengths.total()
    )


def test_edge_case_rows_and_pool_skewed_by_duplicates(spark):
    input_rows = make_edge_case_rows() + [(20, "the same row")] * 300
    docs = add_conflicting_columns(documents(spark, input_rows))
    pieces_df = pack_documents(
        docs, get_tokenizer_path(WORD_TOKENIZER), 2, PackingConfig(pool_bytes=4096)
    )
    expected_counts = Counter()
    packed_counts = Counter()
    for (doc_id, _), ids in zip(
        input_rows,
        encode_texts(WORD_TOKENIZER, [text for _, text in input_rows]),
        strict=True,
    ):
        expected_counts[doc_id] += len(ids)
    actual = rows(pieces_df, "sequence_id", "offset", "doc_id", "length")
    for _, _, doc_id, length in actual:
        packed_counts[doc_id] += length
    assert packed_counts == expected_counts
    assert len({row[:2] for row in actual}) == len(actual)


def test_empty_table_and_invalid_tiers(spark):
    assert (
        rows(
            pack_documents(documents(spark, []), get_tokenizer_path(WORD_TOKENIZER), 2)
        )
        == []
    )
    with pytest.raises(ValueError):
        PackingConfig(tiers=(2048, 1024))
