import random
import zlib
from itertools import combinations, pairwise
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, add_conflicting_columns
from tests.support import LARGE_INPUT_CONF, frame, rows
from tidepeg.llm import queries
from tidepeg.llm.inputs import read_table
from tidepeg.llm.sentences import Sentences, bare
from tidepeg.llm.string_kernel import Landmarks, SubsequenceKernel
from tidepeg.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tidepeg.session import SHUFFLE_PARTITIONS, override_config


@pytest.fixture(scope="module")
def model(spark, sample_tables):
    return queries.toxicity_model(spark, sample_tables)


def test_kernel_matches_brute_force_subsequence_enumeration():
    def get_weights(word: str) -> dict[str, float]:
        padded = f"^{word}$"
        subseqs = [
            (idx[-1] - idx[0] - 3, "".join(padded[i] for i in idx))
            for idx in combinations(range(len(padded)), 4)
        ]
        return {
            subseq: 0.9**gap
            for gap, subseq in sorted(subseqs, reverse=True)
            if gap <= 3
        }

    def kernel(a: str, b: str) -> float:
        return sum(
            weight * get_weights(b).get(subseq, 0)
            for subseq, weight in get_weights(a).items()
        )

    words = ["banana", "", "a", "bandanna", "éclair", "baxnana"]
    landmarks = ["banana", "clair"]
    expected = [
        [
            (kernel(word, landmark) / kernel(landmark, landmark)) ** 3
            for landmark in landmarks
        ]
        for word in words
    ]
    assert np.allclose(
        next(Landmarks(SubsequenceKernel(4, 3, 0.9, 3), landmarks).similarities(words)),
        expected,
    )


def test_stem_has_similarity_one_to_all_its_word_forms():
    forms = ["cretin", "cretinous", "cretinisms"]
    *related, unrelated = next(
        Landmarks(SubsequenceKernel(), ["cretin-", "cretin"]).similarities(
            [*forms, "certain"]
        )
    )
    assert np.allclose([stem_similarity for stem_similarity, _ in related], 1)
    assert related[-1][1] < 0.5 and unrelated.max() < 0.5


def test_repeated_word_does_not_change_sentence_margin(model):
    single_margin, repeated_margin = model.margins(
        Sentences(pa.array(["the studio", "the" + " studio" * 5000]))
    )
    assert single_margin == repeated_margin < 0


def test_sentences_split_on_punctuation_and_newlines_and_merge_spelled_out_words():
    sentences = Sentences(pa.array(["A b. You f o o l, sir\nN-o!", "", "x y", "z"]))
    words = [
        bare(word) for word in sentences.distinct.take(sentences.words).to_pylist()
    ]
    assert [" ".join(words[a:b]) for a, b in pairwise(sentences.offsets)] == [
        "a b",
        "you fool sir",
        "no",
        "x y",
        "z",
    ]
    assert sentences.firsts.tolist() == [0, 3, 3, 4, 5]


def test_precision_and_recall_on_held_out_documents(spark, sample_tables):
    # The smaller samples have too few held-out toxic documents for a meaningful evaluation.
    largest_sample = str(Path(sample_tables).with_name("sf0.1"))
    labels = dict(rows(read_table(spark, largest_sample, "labels"), "doc_id", "toxic"))
    scored = rows(queries.toxicity_scores(spark, largest_sample))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in scored
    )
    outcomes = [
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scored
        if held_out
    ]
    assert outcomes.count((1, 1)) >= 8 * max(
        1, outcomes.count((1, 0)), outcomes.count((0, 1))
    )


def test_detects_obfuscated_insults(spark, model):
    # Synthetic insults, deliberately obfuscated for the test.
    insults = [
        "idiot",
        "IDIOT",
        "i.d.i.o.t",
        "i d i o t",
        "id\N{ZERO WIDTH SPACE}iot",
        "stu*pid",
    ]
    insults += ["stuppid", "patheqtic", "worthlesss"]
    benign = [
        "idea",
        "studio",
        "path",
        "worth it",
        "".join(random.Random(0).choices(ascii_lowercase, k=500)),
    ]
    docs_df = documents(
        spark,
        [
            (i, f"It was the {word} of the day.")
            for i, word in enumerate(benign + insults)
        ],
    )
    assert rows(drop_toxic(docs_df, model), "doc_id") == [
        (i,) for i in range(len(benign))
    ]


def test_scores_do_not_depend_on_partitioning(spark, sample_tables, model):
    docs_df, labels_df = (
        read_table(spark, sample_tables, table) for table in ("documents", "labels")
    )
    with override_config(spark, LARGE_INPUT_CONF | {SHUFFLE_PARTITIONS: "3"}):
        refitted_model = fit_toxicity(
            docs_df.repartition(3), labels_df.filter(~queries.held_out())
        )
    texts = docs_df.toArrow()["text"].combine_chunks()
    assert np.allclose(
        refitted_model.scores(texts), model.scores(texts), rtol=0, atol=1e-6
    )


def test_edge_case_rows_score_low_and_empty_table_returns_no_rows(spark, model):
    scores = rows(
        score_toxicity(
            add_conflicting_columns(documents(spark, make_edge_case_rows())), model
        ),
        "score",
    )
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.5 for (score,) in scores
    )
    assert rows(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    "labels",
    [[], [(1, 0), (2, 1), (None, 1), (3, None), (5, 0), (9, 1), (9, 1), (99, 1)]],
)
def test_training_handles_empty_and_edge_case_labels(spark, labels):
    fitted_model = fit_toxicity(
        documents(spark, make_edge_case_rows()),
        frame(spark, "doc_id bigint, toxic int", labels),
    )
    (score,) = fitted_model.scores(pa.array(["any text"])).to_pylist()
    assert 0 <= score < 0.5
