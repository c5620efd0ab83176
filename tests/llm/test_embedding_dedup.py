"""Test NN-descent deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.support import reference_components
from tests.support import assert_rows_equal
from wardlight.llm import crowds, neighbor_graph
from wardlight.llm.embedding_dedup import find_embedding_duplicates

EMBEDDING_SCHEMA = (
    "vec_id bigint, embedding array<double>, label int, node string, space string"
)


def make_clustered_vectors() -> np.ndarray:
    """Generate random points, borderline pairs, a clique far larger than a neighbor list, a loose cluster and a chain."""
    rng = np.random.default_rng(2)
    base_vectors = rng.standard_normal((900, 32))
    angles = np.linspace(0, 3, 12)[:, None]
    return np.vstack(
        [
            base_vectors,
            base_vectors[:150] + 0.36 * rng.standard_normal((150, 32)),
            base_vectors[200] + 0.05 * rng.standard_normal((300, 32)),
            base_vectors[201] + 0.28 * rng.standard_normal((80, 32)),
            np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1],
            np.repeat(base_vectors[200:201], 50, axis=0),
        ]
    )


def test_links_and_components_match_brute_force(frame):
    vectors = make_clustered_vectors()
    labels = np.arange(len(vectors)) % 5 == 0
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = reference_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.astype(int).tolist())
    actual = sorted(find_embedding_duplicates(frame(rows, EMBEDDING_SCHEMA)).collect())
    link_counts = np.array([row.n_links for row in actual])
    expected = adjacency.sum(axis=1)
    assert (link_counts <= expected).all() and np.mean(
        link_counts[expected > 0] / expected[expected > 0]
    ) >= 0.98
    assert link_counts.max() == expected.max() > 200
    assert all(
        row.component_id in components[row.vec_id]
        and row.kept == (row.component_id == row.vec_id)
        for row in actual
    )
    assert (
        np.mean([row.component_id == min(components[row.vec_id]) for row in actual])
        >= 0.99
    )
    assert actual[0].audited_recall >= 0.98


def test_nn_descent_recovers_missed_links_and_audit_detects_low_recall(
    frame, monkeypatch
):
    monkeypatch.setattr(neighbor_graph, "LEAF_NODES", 4)
    df = frame(
        (
            (vec_id, vector, 0)
            for vec_id, vector in enumerate(make_clustered_vectors()[:-50].tolist())
        ),
        EMBEDDING_SCHEMA,
    )
    nodes_df = df.selectExpr(
        "vec_id AS node",
        "string(label) AS space",
        "embedding AS vector",
        "0D AS radius",
    )
    initial_graph = neighbor_graph.NeighborGraph(nodes_df, 0.93, 8).seeded(
        trees=2, seed=1
    )
    assert initial_graph.refined().links.count() > 2 * initial_graph.links.count()
    with pytest.raises(RuntimeError, match="recall"):
        find_embedding_duplicates(df, trees=1, max_attempts=1)


def make_vectors_with_similar_pairs(
    size: int, num_pairs: int, cosine: float = 0.935
) -> list[tuple]:
    """Generate random same-label vectors, pairing the first ``num_pairs`` with the next at similarity ``cosine``."""
    vectors = np.random.default_rng(4).standard_normal((size, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    anchors = vectors[:num_pairs]
    neighbors = vectors[num_pairs : 2 * num_pairs]
    neighbors -= np.vecdot(neighbors, anchors)[:, None] * anchors
    neighbors[:] = cosine * anchors + np.sqrt(
        1 - cosine**2
    ) * neighbors / np.linalg.norm(neighbors, axis=1, keepdims=True)
    return [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]


def test_audit_samples_until_it_finds_rare_links_and_retains_them(frame, monkeypatch):
    monkeypatch.setattr(neighbor_graph, "LEAF_NODES", 4)
    df = frame(make_vectors_with_similar_pairs(600, 10), EMBEDDING_SCHEMA)
    low_recall_options = {"trees": 1, "max_attempts": 1, "audited_vectors": 10}
    with pytest.raises(RuntimeError, match="recall"):
        find_embedding_duplicates(df, **low_recall_options)

    linked_rows = (
        find_embedding_duplicates(df, min_recall=0, **low_recall_options)
        .filter("n_links > 0")
        .collect()
    )
    assert sorted(row[:3] for row in linked_rows) == [
        (vec_id, 1, vec_id % 10) for vec_id in range(20)
    ]
    assert linked_rows[0].audited_recall < 0.98


def test_tree_count_scales_with_tree_depth(frame, monkeypatch):
    # On a table this small, NN-descent would compensate for too few trees, so refinement only repeats the first tree.
    monkeypatch.setattr(
        neighbor_graph.NeighborGraph,
        "refined",
        lambda graph: graph.seeded(trees=1, seed=1000),
    )
    result_df = find_embedding_duplicates(
        frame(make_vectors_with_similar_pairs(4000, 400, 0.805), EMBEDDING_SCHEMA),
        threshold=0.8,
        max_attempts=1,
    )
    assert result_df.first().audited_recall >= 0.98


def test_dense_clusters_collapse_to_few_nodes_with_exact_partial_link_counts(
    frame, monkeypatch
):
    monkeypatch.setattr(crowds, "LEAF_NODES", 100)
    monkeypatch.setattr(crowds, "TILE_VECTORS", 200)
    angles = np.concatenate(
        [
            np.zeros(1500),
            np.full(500, 0.38),
            np.linspace(-0.5, 0.9, 30),
            np.full(100, 1.5),
        ]
    )[:, None]
    centers = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    vectors = centers + 0.015 * np.random.default_rng(3).standard_normal(centers.shape)
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_counts = (normalized @ normalized.T >= 0.93).sum(axis=1) - 1
    expected = [
        (vec_id, n_links, 2030 * (vec_id >= 2030))
        for vec_id, n_links in enumerate(expected_counts.tolist())
    ]

    df = frame(
        ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())),
        EMBEDDING_SCHEMA,
    )
    assert_rows_equal(
        find_embedding_duplicates(df).select("vec_id", "n_links", "component_id"),
        expected,
    )
    distinct_df = df.selectExpr(
        "'' AS space", "embedding AS vector", "vec_id AS first_id", "1L AS copies"
    )
    assert crowds.VectorClusters.of(distinct_df, 0.93).nodes.count() < 150


def test_invalid_or_incomparable_vectors_have_no_links(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
        (33, [1.0, 0.0, 0.0], 1),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    parallel = [
        (None, [1.0, 0.0]),
        (3, [1.0, -0.0]),
        (3, [1.0, -0.0]),
        (2, [1e300, 1e298]),
        (4, [1e-300, 0.0]),
    ]
    rows += [(vec_id, vector, 1) for vec_id, vector in parallel]
    expected = singletons + [(vec_id, 4, 2, vec_id == 2) for vec_id, _ in parallel]
    assert_rows_equal(
        find_embedding_duplicates(frame(rows, EMBEDDING_SCHEMA)).drop("audited_recall"),
        expected,
    )


def test_empty_input_returns_no_rows(frame):
    assert find_embedding_duplicates(frame([], EMBEDDING_SCHEMA)).isEmpty()
