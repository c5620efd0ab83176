"""Test SimHash against a reference implementation and a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    reference_components,
    min_non_null_id,
    generate_text,
)
from tests.support import assert_rows_equal
from wardlight.llm import clusters
from wardlight.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_simhash_duplicates,
)

# Each text extends the previous one by a few words, so the first and last are only connected transitively.
NEAR_DUPLICATE_CHAIN = [
    (100 - step, " ".join(generate_text(1, 2000).split()[: 1000 + 4 * step]))
    for step in range(50)
]


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_groups(fingerprints: set[int], radius: int) -> dict[int, set[int]]:
    return reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= radius
        ),
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_components_match_reference(documents, either_route):
    rows = (
        EDGE_CASE_DOCUMENTS
        + NEAR_DUPLICATE_CHAIN
        + [(200, "one TWO three"), (201, "One\ttwo\n three ")]
    )
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = reference_groups(set(fingerprints), 4)
    assert any(
        hamming_distance(*pair) > 4
        for component in components.values()
        for pair in combinations(component, 2)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id, doc_id == component_id)
        for (doc_id, _), fingerprint in zip(rows, fingerprints)
        for component_id in [
            min_non_null_id(
                row[0]
                for row, other in zip(rows, fingerprints)
                if other in components[fingerprint]
            )
        ]
    ]
    result_df = find_simhash_duplicates(documents(rows))
    assert_rows_equal(
        result_df.selectExpr(
            "doc_id", "format_string('%016x', fingerprint)", "component_id", "kept"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(4, 10**6), (4, 50), (9, 1), (0, 50)]
)
def test_tiling_and_bucketing_preserve_connected_components(frame, radius, bucket_size):
    rng, fingerprints = Random(radius), {0, -1}
    for _ in range(150):
        base = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, radius + 1)))
            for _ in range(3)
        )
        fingerprints.update((base ^ mask) - 2**63 for mask in [0, *flip_masks])
    edges_df = link_similar_fingerprints(
        frame([(node,) for node in fingerprints], "node bigint"),
        radius,
        bucket_size,
        tile_size=20,
    )
    assert reference_components(fingerprints, edges_df.collect()) == reference_groups(
        fingerprints, radius
    )


def test_sparsification_preserves_components_with_fewer_edges(monkeypatch):
    monkeypatch.setattr(clusters, "HELD_LINKS", 300)
    rng = np.random.default_rng(0)
    edge_batches = [7 * rng.integers(0, 20, (2, 200)) + i % 7 for i in range(50)]
    sparse_edges = [
        tuple(row.values())
        for batch in clusters.sparsify_edges(edge_batches)
        for row in batch.to_pylist()
    ]
    assert len(sparse_edges) == 133
    assert reference_components(range(140), sparse_edges) == reference_components(
        range(140), np.hstack(edge_batches).T.tolist()
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS + NEAR_DUPLICATE_CHAIN, []], ids=["odd", "empty"]
)
def test_deduplication_keeps_one_row_per_component_and_all_columns(documents, rows):
    components = reference_groups({reference_fingerprint(text) for _, text in rows}, 4)
    deduplicated_df = drop_near_duplicates(documents(rows))
    assert deduplicated_df.columns == documents([]).columns
    component_keys = sorted(
        min(components[reference_fingerprint(row.text)])
        for row in deduplicated_df.collect()
    )
    assert component_keys == sorted(set(map(min, components.values())))
