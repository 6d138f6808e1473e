import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns
from tests.support import rows
from tidepeg.llm import merge_dropout
from tidepeg.llm.inputs import read_table, get_tokenizer_path
from tidepeg.llm.merge_dropout import (
    PieceModel,
    _decode,
    _encode,
    decode_ids,
    encode_documents,
)
from tidepeg.llm.queries import dropout_encodings

TEXTS = st.lists(
    st.text() | st.text("the rain-=\n", max_size=200), min_size=1, max_size=5
)
SENTENCE = "Unbelievably, the international community misunderstood everything.    "


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=get_tokenizer_path("piece_bpe_32k.model"))


def encode(model, texts, dropout, seed=0):
    return _encode(
        model, dropout, pa.array(texts, pa.string()), pa.array([seed] * len(texts))
    )


@given(texts=TEXTS)
@settings(deadline=None)
def test_token_ids_match_sentencepiece_without_dropout(model, processor, texts):
    texts = [text.replace("▁", "") for text in texts]
    assert encode(model, texts, 0).to_pylist() == processor.encode(texts)


@given(texts=TEXTS, dropout=st.floats(0, 1))
@settings(deadline=None)
def test_round_trip_is_lossless_at_any_dropout_rate(model, processor, texts, dropout):
    texts = [*texts, " ▁a▁ <s>"]
    encoded = encode(model, texts, dropout)
    assert _decode(model, encoded).cast(pa.string()).to_pylist() == texts
    assert [processor.decode(ids) for ids in encoded.to_pylist()] == texts


def test_long_and_short_segment_code_paths_match(model, processor, monkeypatch):
    texts = [SENTENCE * 5, " " * 150 + "=" * 99, "therein" * 30]
    assert encode(model, texts, 0).to_pylist() == processor.encode(texts)
    expected = encode(model, texts, 0.3)
    monkeypatch.setattr(merge_dropout, "_SEGMENT_LENGTHS", (1,))
    assert encode(model, texts, 0.3) == expected


def test_dropout_depends_on_seed_and_matches_sentencepiece_sampling_length(
    model, processor
):
    text = SENTENCE * 1000
    (first_ids,), (second_ids,) = (
        encode(model, [text], 0.1, seed) for seed in (1, 9**9)
    )
    assert encode(model, ["a", text], 0.1, 1)[1] == first_ids != second_ids
    assert len(first_ids) == pytest.approx(
        len(processor.encode(text, enable_sampling=True, alpha=0.1)), rel=0.05
    )


def test_sample_round_trip(spark, sample_tables, processor):
    texts = dict(rows(read_table(spark, sample_tables, "documents"), "doc_id", "text"))
    actual = rows(dropout_encodings(spark, sample_tables))
    assert {
        doc_id: processor.decode(ids)
        for doc_id, ids, count, lossless in actual
        if lossless
    } == texts


def test_edge_case_rows_and_empty_table(spark, model):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    decoded_df = encode_documents(docs, model).withColumn(
        "back", decode_ids("ids", model)
    )
    actual = rows(decoded_df, "doc_id", "text", "back", "ids")
    assert len(actual) == len(make_edge_case_rows()) and all(
        text == decoded_text for _, text, decoded_text, _ in actual
    )
    assert [ids for doc_id, _, _, ids in actual if doc_id in (1, 2)] == [None, []]
    assert actual[-1] == actual[-2]
    assert rows(encode_documents(documents(spark, []), model)) == []
