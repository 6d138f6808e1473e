import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    find_reference_components,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows
from tidepeg.llm import minhash
from tidepeg.llm.inputs import read_table
from tidepeg.llm.minhash import MinHash, drop_near_duplicates, mark_near_duplicates
from tidepeg.llm.queries import near_copies


def build_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_near_duplicates(docs: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {doc_id: build_shingles(text, shingle_size) for doc_id, text in docs}
    pairs = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in pairs
        if overlap
        and 5 * overlap >= 4 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in find_reference_components(shingles, edges).items()
    )


def test_sample_matches_brute_force(spark, sample_tables):
    docs = rows(read_table(spark, sample_tables, "documents"), "doc_id", "text")
    assert rows(near_copies(spark, sample_tables)) == brute_force_near_duplicates(
        docs, 2
    )


def test_large_buckets_have_no_false_negatives_near_threshold(spark, monkeypatch):
    monkeypatch.setattr(minhash, "TILE_WEIGHT", 2000)
    rng = random.Random(0)
    texts = [generate_text(0, 50).split()]
    for i in range(300):
        texts.append(list(rng.choice(texts[: 1 + i // 10])))
        for _ in range(rng.choice([0, 1, 2, 3, 3, 3])):
            texts[-1][rng.randrange(50)] = f"new{rng.randrange(3)}"
    texts += [
        ["A"],
        ["a"],
        ["É"],
        ["é"],
        list("bcdefg"),
        list("bcdef"),
        list("hijkl"),
        list("hijk"),
    ]
    docs = list(
        zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True)
    )
    marked_df = mark_near_duplicates(
        documents(spark, docs).repartition(3), MinHash(shingle_words=2)
    )
    assert rows(
        marked_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == brute_force_near_duplicates(docs, 2)


@pytest.mark.parametrize(("shared", "survivors"), [(80, 2000), (50, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    word_lists = [generate_text(seed, 100, 10**9).split() for seed in range(2000)]
    num_exclusive = (100 - shared) // 2
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words[num_exclusive:], words[:-num_exclusive])
    ]
    hasher = MinHash(shingle_words=1)
    signatures = hasher.signatures(hasher.shingle_sets(pa.array(texts)))
    assert (
        len(
            hasher.plausible(signatures, np.arange(0, 4000, 2), np.arange(1, 4000, 2))[
                0
            ]
        )
        == survivors
    )


def test_edge_case_rows(spark):
    docs = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    assert rows(
        mark_near_duplicates(docs),
        "doc_id",
        "n_shingles",
        "component_id",
        "group_size",
        "kept",
    ) == [
        (None, 66, None, 1, True),
        (None, 66, -12, 2, False),
        (-12, 66, -12, 2, True),
        (1, 0, 1, 1, True),
        (2, 0, 2, 1, True),
        (3, 0, 3, 1, True),
        (4, 59_996, 4, 1, True),
        (5, 1, 5, 1, True),
        (6, 1, 6, 1, True),
        *[(9, 66, 9, 1, True)] * 2,
        *[(11, 66, 11, 2, True)] * 2,
    ]


def test_empty_table_and_unsupported_threshold(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError):
        MinHash(threshold=0.01)
