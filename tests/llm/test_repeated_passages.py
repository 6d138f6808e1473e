import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import rows
from tidepeg.llm import stretches
from tidepeg.llm.inputs import read_table
from tidepeg.llm.queries import repeated_passages
from tidepeg.llm.relative_lz import (
    ReferenceIndex,
    factorize_greedily,
    remove_duplicate_spans,
)
from tidepeg.llm.sparse_suffixes import remove_later_repeats


def make_overlapping_repeat_rows() -> list[tuple]:
    """Generate documents from a tiny vocabulary so that repeated spans overlap, nest and end at every position."""
    rng = random.Random(1)
    texts = [
        generate_text(seed, rng.randrange(90), vocabulary=2) for seed in range(60)
    ] + ["a " * 40, "a b " * 7]
    return [
        (rng.randrange(10**6), text.replace(" ", rng.choice([" ", "\n", " \t"])))
        for text in texts + texts[:3]
    ]


def brute_force_remove_repeats(
    docs: list[tuple], window_size: int, keep_first: bool
) -> Counter:
    """Return each document's id, original word count and remaining words, using an exhaustive n-gram index."""
    words = [split_words(text) for _, text in docs]
    ngram_index = defaultdict(list)
    for row_idx, (doc_id, _) in enumerate(docs):
        for start in range(len(words[row_idx]) - window_size + 1):
            ngram_index[tuple(words[row_idx][start : start + window_size])].append(
                ((doc_id is None, doc_id, start), row_idx)
            )
    removed_positions = {
        (row_idx, location[-1] + offset)
        for occurrences in ngram_index.values()
        for location, row_idx in occurrences
        if len(occurrences) > 1 and not (keep_first and location == min(occurrences)[0])
        for offset in range(window_size)
    }
    return Counter(
        (
            doc_id,
            len(words[row_idx]),
            *[
                word
                for position, word in enumerate(words[row_idx])
                if (row_idx, position) not in removed_positions
            ],
        )
        for row_idx, (doc_id, _) in enumerate(docs)
    )


def outcome(cleaned_df) -> Counter:
    actual = rows(cleaned_df, "doc_id", "n_words", "n_removed", "text")
    assert all(
        n_words - n_removed == len(split_words(text))
        for _, n_words, n_removed, text in actual
    )
    return Counter(
        (doc_id, n_words, *split_words(text)) for doc_id, n_words, _, text in actual
    )


parametrize_removal_operators = pytest.mark.parametrize(
    ("remove", "keep_first"),
    [(remove_duplicate_spans, False), (remove_later_repeats, True)],
)


@parametrize_removal_operators
@pytest.mark.parametrize("block_stretches", [stretches.BLOCK_STRETCHES, 30])
def test_matches_brute_force_including_skewed_anchors(
    spark, monkeypatch, remove, keep_first, block_stretches
):
    monkeypatch.setattr(stretches, "BLOCK_STRETCHES", block_stretches)
    cleaned_df = remove(
        documents(spark, make_overlapping_repeat_rows()).repartition(3), 13
    )
    assert outcome(cleaned_df) == brute_force_remove_repeats(
        make_overlapping_repeat_rows(), 13, keep_first
    )


@parametrize_removal_operators
def test_edge_case_rows(spark, remove, keep_first):
    cleaned_df = remove(
        add_conflicting_columns(documents(spark, make_edge_case_rows())), 35
    )
    assert outcome(cleaned_df) == brute_force_remove_repeats(
        make_edge_case_rows(), 35, keep_first
    )
    assert rows(
        cleaned_df.filter("doc_id between 1 and 6"), "doc_id", "text", "id"
    ) == [(*row, "mine") for row in make_edge_case_rows()[:6]]


@parametrize_removal_operators
def test_empty_table(spark, remove, keep_first):
    assert rows(remove(documents(spark, []))) == []


def test_sample_matches_brute_force_keeping_first_occurrence(spark, sample_tables):
    docs = rows(read_table(spark, sample_tables, "documents"), "doc_id", "text")
    assert outcome(
        repeated_passages(spark, sample_tables)
    ) == brute_force_remove_repeats(docs, 50, keep_first=True)


def test_span_removal_records_source_id_and_preserves_whitespace(spark):
    passage = generate_text(1, 50)
    short_passage = generate_text(1, 49)
    docs = documents(
        spark,
        [
            (8, f"Title\n\n{passage}\nThe  end"),
            (3, f"{passage} more"),
            (5, short_passage),
        ],
    )
    rows_by_id = {row.doc_id: row for row in remove_later_repeats(docs).collect()}
    assert (
        rows_by_id[8].text,
        rows_by_id[8].removed_spans,
        rows_by_id[8].source_ids,
    ) == ("Title\n\nThe  end", [(1, 51)], [3])
    assert (rows_by_id[3].repeated_spans, rows_by_id[3].removed_spans) == (
        [(0, 50)],
        [],
    )
    assert rows_by_id[5].repeated_spans == []


def test_greedy_factorization_selects_longest_match():
    symbols = np.array([*b"abcdxcde", 0, *b"abc", 1, *b"bcde", 2])
    positions, lengths = factorize_greedily(
        ReferenceIndex(symbols, 8), np.array([0]), np.array([8])
    )
    assert list(zip(positions, lengths, strict=True)) == [
        (0, 3),
        (3, 1),
        (4, 0),
        (5, 3),
    ]
