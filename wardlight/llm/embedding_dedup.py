"""Near-duplicate detection for embeddings using NN-descent, with a recall audit."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.functions.quoting import quote_identifier
from wardlight.llm.batches import slice_by_key, map_batches
from wardlight.llm.clusters import LINK, sparsify_edges, with_component_leader
from wardlight.llm.crowds import VectorClusters
from wardlight.llm.neighbor_graph import OFFER, NeighborGraph
from wardlight.llm.vectors import cosine_upper_bounds, normalize_vectors
from wardlight.operators.joins import lookup_join
from wardlight.session import materialize

MIN_TREES = 8
AUDIT_BATCH_ROWS = 512
# Approximate number of vector components broadcast per audit block.
AUDIT_BLOCK_VALUES = 1 << 21


def find_embedding_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    **search_options: float,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept, audited_recall`` for each row of ``embeddings``.

    Vectors with the same label and dimension are linked if the search finds a cosine similarity of at least
    ``threshold``, in double precision. The smallest ID in each connected component is its ``component_id`` and is
    marked ``kept``. See :func:`build_similarity_graph` for ``search_options`` and the meaning of ``audited_recall``.

    Identical vectors and dense clusters of near-identical vectors are searched as a single node, regardless of
    size. Their link counts are still exact.

    A row has no links if its label is null or its vector is null, empty, zero, or has a null or non-finite
    component. Repeated rows count as duplicates. A null ID represents a component only if it has no other ID.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes)[vector_column] == "array<float>"
        else "array<double>"
    )
    rows = embeddings.selectExpr(
        f"bigint({quote_identifier(id_column)}) AS vec_id",
        f"CAST({quote_identifier(vector_column)} AS {vector_type}) AS vector",
        f"string({quote_identifier(label_column)}) AS label",
    ).selectExpr("vec_id", "vector", "concat(size(vector), ':', label) AS space")
    is_finite = "forall(vector, value -> abs(value) < double('inf'))"
    is_valid = f"(space IS NOT NULL AND {is_finite} AND exists(vector, value -> value != 0)) IS TRUE"

    by_vector = rows.filter(is_valid).groupBy("space", "vector")
    clusters = VectorClusters.of(
        by_vector.agg(F.expr("min(vec_id) AS first_id"), F.expr("count(*) AS copies")),
        threshold,
    )
    graph, recall = build_similarity_graph(clusters.nodes, threshold, **search_options)
    pairs, vectors = clusters.confirmed(graph.links)
    leaders = with_component_leader(
        clusters.nodes.select("node", "first_id"),
        map_batches(pairs, _sparsify_edge_batches, LINK),
        "first_id",
    )
    vector_components = lookup_join(
        vectors, leaders, "node", keys_from=clusters.vectors, spread_by="member"
    )

    joined = lookup_join(
        rows.filter(is_valid),
        vector_components,
        ["space", "vector"],
        spread_by="vec_id",
    )
    valid_rows = joined.selectExpr("vec_id", "n_links", "leader AS component_id")
    invalid_rows = rows.filter(f"NOT ({is_valid})").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return valid_rows.union(invalid_rows).selectExpr(
        "*", "vec_id <=> component_id AS kept", f"{recall!r}D AS audited_recall"
    )


def build_similarity_graph(
    nodes: DataFrame,
    threshold: float,
    *,
    list_size: int = 8,
    trees: int | None = None,
    min_recall: float = 0.98,
    audited_vectors: int = 2000,
    linked_vectors: int = 500,
    max_attempts: int = 5,
) -> tuple[NeighborGraph, float]:
    """Build a similarity graph over the materialized ``nodes`` and return it with its estimated edge recall.

    The graph is seeded from ``trees`` random projection trees (by default, enough for the largest space) and refined
    until an iteration finds no new edges. If the audited recall is below ``min_recall``, twice as many trees are
    added and NN-descent continues. Raises ``RuntimeError`` if the final attempt fails the audit.

    The audit runs a brute-force search for about ``audited_vectors`` nodes within their spaces, growing the sample
    until ``linked_vectors`` nodes have an edge or all nodes are sampled. The sparser the graph, the closer the cost is
    to an all-pairs comparison. Edges found only by the audit are added after recall is measured. If the audit finds no
    edges, it has compared all pairs and proved that none are missing; only then does an edgeless graph have recall 1.
    """
    graph = NeighborGraph(nodes, threshold, list_size)
    if trees is None:
        trees = max(MIN_TREES, graph.trees_needed())
    true_degrees, true_edges = _sample_ground_truth(
        graph, audited_vectors, linked_vectors
    )
    for attempt in range(max_attempts):
        graph = graph.seeded(trees << attempt, seed=1000 + attempt).refined()
        while graph.links.filter("fresh").count():
            graph = graph.refined()
        if not true_degrees:
            return graph, 1.0
        if (recall := _estimate_recall(graph, true_degrees)) >= min_recall:
            return (
                graph.with_links(reduce(DataFrame.union, true_edges))
                if recall < 1
                else graph
            ), recall
    raise RuntimeError(
        f"The recall is still below {min_recall} after {max_attempts} attempts."
    )


def _sample_ground_truth(
    graph: NeighborGraph, min_sampled: int, min_linked: int
) -> tuple[dict[int, int], list[DataFrame]]:
    """Compute exact degrees for random blocks of nodes, increasing the block size as the sample grows.

    Returns the degrees by node and one DataFrame of edges per block. The degrees are empty only if no node has an edge.
    """
    if min(min_sampled, min_linked) < 1:
        raise ValueError(
            "The audit needs a positive number of vectors, and of linked ones."
        )
    num_nodes, avg_dimension = graph.nodes.selectExpr(
        "count(*)", "avg(size(vector))"
    ).first()
    sample_bucket = F.pmod(F.xxhash64("space", "vector"), F.lit(num_nodes))
    degrees, edges, start = {}, [], 0
    while start < num_nodes and (start < min_sampled or len(degrees) < min_linked):
        stop = start + min(
            max(min_sampled, 3 * start), math.ceil(AUDIT_BLOCK_VALUES / avg_dimension)
        )
        block_edges = _find_exact_edges(
            graph, graph.nodes.filter((sample_bucket >= start) & (sample_bucket < stop))
        )
        if block_degrees := block_edges.groupBy("node").count().collect():
            degrees.update(block_degrees)
            edges.append(block_edges)
        start = stop
    return degrees, edges


def _find_exact_edges(graph: NeighborGraph, sample: DataFrame) -> DataFrame:
    """Compare each node in a small ``sample`` with every node in its space and materialize the resulting edges."""
    columns = ("node", "space", "vector", "radius")
    threshold = graph.threshold
    tile_size = AUDIT_BATCH_ROWS
    sample_broadcast = sample.sparkSession.sparkContext.broadcast(
        sample.select(*columns).toArrow()
    )

    def tile_by_space(
        table: pa.Table,
    ) -> dict[str, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
        """Split each space into tiles of node IDs, unit vectors and radii."""
        tiles = {}
        for batch in table.sort_by("space").to_batches():
            spaces = batch["space"].to_numpy(zero_copy_only=False)
            for space_slice in slice_by_key(spaces):
                group = batch[space_slice]
                arrays = (
                    group["node"].to_numpy(),
                    normalize_vectors(group["vector"]),
                    group["radius"].to_numpy(),
                )
                for start in range(0, len(group), tile_size):
                    tiles.setdefault(spaces[space_slice.start], []).append(
                        tuple(array[start : start + tile_size] for array in arrays)
                    )
        return tiles

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_tiles = tile_by_space(sample_broadcast.value)
        for batch in batches:
            for space, candidate_tiles in tile_by_space(pa.table(batch)).items():
                for (query_ids, query_vectors, query_radii), (
                    candidate_ids,
                    candidate_vectors,
                    candidate_radii,
                ) in product(query_tiles.get(space, ()), candidate_tiles):
                    cosines = query_vectors @ candidate_vectors.T
                    if query_radii.any() or candidate_radii.any():
                        cosines = cosine_upper_bounds(
                            cosines, query_radii[:, None] + candidate_radii
                        )
                    if cosines.max() >= threshold:
                        query_idx, candidate_idx = np.nonzero(
                            (cosines >= threshold)
                            & (query_ids[:, None] != candidate_ids)
                        )
                        matches = {
                            "node": query_ids[query_idx],
                            "neighbor": candidate_ids[candidate_idx],
                            "cosine": cosines[query_idx, candidate_idx],
                        }
                        yield pa.record_batch(matches)

    edges = materialize(map_batches(graph.nodes.select(*columns), find_matches, OFFER))
    sample_broadcast.destroy()
    return edges


def _estimate_recall(graph: NeighborGraph, true_degrees: dict[int, int]) -> float:
    """Return the lower of micro-averaged (per-edge) and macro-averaged (per-node) recall on the sample."""
    found_degrees = dict(
        graph.links.filter(f"node IN ({', '.join(map(str, true_degrees))})")
        .groupBy("node")
        .count()
        .collect()
    )
    expected = np.array(list(true_degrees.values()))
    retrieved = np.minimum(
        [found_degrees.get(node, 0) for node in true_degrees], expected
    )
    return float(min(retrieved.sum() / expected.sum(), (retrieved / expected).mean()))


def _sparsify_edge_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return sparsify_edges(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )
