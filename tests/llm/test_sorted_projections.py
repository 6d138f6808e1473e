import math

import numpy as np

from tests.llm.corpus import find_reference_components, add_conflicting_columns
from tests.support import frame, rows
from tidepeg.llm import sorted_projections
from tidepeg.llm.inputs import SCHEMAS
from tidepeg.llm.sorted_projections import SortedProjections, mark_near_vectors

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def generate_test_vectors() -> np.ndarray:
    """Generate random vectors, neighbors on both sides of the threshold, tight and loose clusters, and duplicates."""
    noise = np.random.default_rng(0).standard_normal
    scattered = noise((900, 32))
    neighbors = scattered[:300] + 0.39 * noise((300, 32))
    tight = scattered[0] + 0.05 * noise((200, 32))
    loose = scattered[1] + 0.28 * noise((200, 32))
    return np.vstack(
        [scattered, neighbors, tight, loose, loose[:10], loose[:10], 3 * tight[:4]]
    ).astype(np.float32)


def test_matches_brute_force_with_clusters_larger_than_window_and_tile(
    spark, monkeypatch
):
    monkeypatch.setattr(sorted_projections, "BLOCK_VECTORS", 40)
    vectors = generate_test_vectors()
    ids = np.random.default_rng(1).permutation(len(vectors))
    labels = np.arange(len(vectors)) % 2
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = find_reference_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = sorted(
        (i, n, components[i], components[i] == i)
        for i, n in zip(ids, adjacency.sum(1), strict=True)
    )

    embeddings_df = frame(
        spark, SCHEMAS["embeddings"], zip(ids, vectors, labels, strict=True)
    ).repartition(3)
    assert (
        rows(
            mark_near_vectors(embeddings_df, SortedProjections(window=8)),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_finds_neighbors_of_vectors_at_edge_of_dense_cluster(spark):
    noise = np.random.default_rng(2).standard_normal
    centroid = np.sign(noise(64))
    vectors = np.vstack(
        [centroid + 0.14 * noise((3000, 64)), centroid + 0.44 * noise((1000, 64))]
    ).astype(np.float32)
    normalized = vectors / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    adjacency = normalized @ normalized.T >= 0.93
    components = ids = np.arange(len(vectors))
    while (
        (propagated := np.where(adjacency, components, len(ids)).min(1)) != components
    ).any():
        components = propagated
    expected = list(
        zip(ids, adjacency.sum(1) - 1, components, components == ids, strict=True)
    )

    embeddings_df = frame(
        spark, SCHEMAS["embeddings"], [(i, vectors[i], 0) for i in ids]
    ).repartition(3)
    actual = rows(mark_near_vectors(embeddings_df), *RESULT_COLUMNS)
    assert [
        row
        for row, expected_row in zip(actual, expected, strict=True)
        if row != expected_row
    ] == []


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    input_rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    input_rows += [
        (1, [1.0, 0.0], None),
        (2, [1.0, 0.0], None),
        (3, [1.0, 0.0, 0.0], 1),
        (4, [1.0, 0.0], 2),
    ]
    input_rows += [
        (5, [1e38, 0.0], 1),
        (None, [1e-38, -0.0], 1),
        (6, [0.0, 1.0], 1),
        (6, [0.0, 1.0], 1),
    ]
    marked_df = mark_near_vectors(
        add_conflicting_columns(frame(spark, SCHEMAS["embeddings"], input_rows))
    )
    assert rows(marked_df, *RESULT_COLUMNS) == [
        (None, 1, 5, False),
        *[(singleton_id, 0, singleton_id, True) for singleton_id in range(1, 5)],
        (5, 1, 5, True),
        *[(6, 1, 6, True)] * 2,
        *[(singleton_id, 0, singleton_id, True) for singleton_id in range(10, 22)],
    ]


def test_handles_empty_table(spark):
    assert rows(mark_near_vectors(frame(spark, SCHEMAS["embeddings"], []))) == []


def test_pass_count_grows_with_vector_count():
    assert (
        SortedProjections().passes(10)
        < SortedProjections().passes(10**4)
        < SortedProjections().passes(10**9)
        < 200
    )
