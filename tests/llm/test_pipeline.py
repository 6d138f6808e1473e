import pytest

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, generate_text, add_conflicting_columns
from tests.support import frame, rows
from tidepeg.llm.inputs import SCHEMAS
from tidepeg.scratch import materialize


def test_each_stage_drops_expected_documents(spark, sample_tables):
    original = generate_text(100, 200)
    passage = generate_text(101, 40)
    suffix = generate_text(102, 20)
    injected_rows = [
        # Synthetic toxic example.
        (20, "You stupid idiot. What a pathetic loser."),
        (21, original),
        (22, original.replace(" ", "\n")),
        (23, original + " and so on"),
        (24, f"Before\n{passage} {suffix}"),
        (25, passage),
    ]
    docs = add_conflicting_columns(
        frame(spark, SCHEMAS["documents"], make_edge_case_rows() + injected_rows)
    )
    expected_ids = [doc_id for (doc_id,) in rows(docs, "doc_id")]
    dropped_ids_by_stage = {
        "toxicity": [20],
        "exact_dedup": [None, 2, 11, 22],
        "minhash_near_dedup": [23],
        "substring_dedup": [25],
    }
    *filter_stages, (_, pack_fn) = corpus_pipeline.STAGES
    for name, stage_fn in filter_stages:
        retained_df = materialize(stage_fn(spark, docs, sample_tables))
        for doc_id in dropped_ids_by_stage[name]:
            expected_ids.remove(doc_id)
        assert (
            retained_df.dtypes == docs.dtypes
            and [doc_id for (doc_id,) in rows(retained_df, "doc_id")] == expected_ids
        ), name
        docs = retained_df
    assert rows(docs.filter("doc_id = 24"), "text", "n_chars") == [
        (f"Before\n{suffix}", 7 + len(suffix))
    ]
    assert [
        doc_id
        for (doc_id,) in rows(
            pack_fn(spark, docs, sample_tables).filter("start = 0"), "doc_id"
        )
    ] == expected_ids


@pytest.fixture
def empty_corpus(spark, tmp_path) -> str:
    for table in ("documents", "labels"):
        frame(spark, SCHEMAS[table], []).write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    return str(tmp_path)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert rows(corpus_pipeline.run(spark, empty_corpus)) == []
