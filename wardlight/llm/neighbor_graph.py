"""An approximate nearest-neighbor graph of vectors, refined by NN-descent.

See Dong et al., "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures" (2011): a
neighbor's neighbor is likely to be a neighbor. In each iteration, every node is the pivot of a local join over its
neighbors and reverse neighbors, and each new pair becomes a candidate for both nodes' neighbor lists.

A link is an edge whose cosine similarity is at least the threshold. A neighbor list grows once it is full of links,
so links are never evicted and there is always capacity to explore other candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import slice_by_key, map_batches, rebatch_by_group
from wardlight.llm.vectors import (
    cosine_upper_bounds,
    normalize_vectors,
    with_projection_codes,
)
from wardlight.session import materialize

OFFER = "node long, neighbor long, cosine double"
LEAF_NODES = 128
BLOCK_NODES = 2048
HELD_PAIRS = 1 << 20
PAIRS_AT_ONCE = 1 << 12


@dataclass(frozen=True)
class NeighborGraph:
    """Materialized ``nodes`` (``node, space, vector, radius``) and ``edges`` (``node, neighbor, cosine, fresh, active``).

    Nodes are only compared within the same ``space``. A node with a ``radius`` represents a ball of vectors, and its
    cosine similarities are upper bounds over that ball.

    A ``fresh`` edge is new since the last iteration. A node is compared with the neighbors of the nodes that its
    ``active`` edges point to. All edges are active unless the neighbor list has grown, in which case only
    ``list_size`` of its links are. This keeps the cost of a clique quadratic rather than cubic.
    """

    nodes: DataFrame
    threshold: float
    list_size: int
    edges: DataFrame | None = None

    @property
    def is_link(self) -> str:
        return f"(cosine >= {self.threshold!r}D)"

    @property
    def links(self) -> DataFrame:
        """The edges at or above the threshold, each in both directions."""
        return self.edges.filter(self.is_link)

    def trees_needed(self, miss_rate: float = 0.005) -> int:
        """Estimate the number of trees needed so that only ``miss_rate`` of pairs at the threshold never share a leaf.

        A random hyperplane separates two vectors with probability angle / pi, and the largest space has the deepest
        trees. Splitting into equal-sized leaves separates about as many pairs as one extra hyperplane.
        """
        max_space_size = (
            self.nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 0
        )
        if max_space_size <= LEAF_NODES:
            return 1
        depth = math.log2((max_space_size - 1) / (LEAF_NODES - 1))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** (depth + 1)
        return math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))

    def with_links(self, links: DataFrame) -> NeighborGraph:
        """Add precomputed ``node, neighbor, cosine`` edges in both directions."""
        return self._accept(links.union(links.select("neighbor", "node", "cosine")))

    def seeded(self, trees: int, seed: int) -> NeighborGraph:
        """Seed the graph with each node's nearest neighbors within the leaves of random projection trees.

        Sorting by the signs of random projections orders a tree's nodes by leaf. The sorted nodes are split into
        fixed-size leaves, so leaf size stays bounded even in a dense region or a large space.
        """
        threshold = self.threshold
        list_size = self.list_size
        leaf_size = LEAF_NODES

        def find_leaf_neighbors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for leaf in rebatch_by_group(batches, "forest", leaf_size):
                unit_vectors = normalize_vectors(leaf["vector"])
                nodes = leaf["node"].to_numpy()
                radii = leaf["radius"].to_numpy()
                cosines = np.triu(
                    cosine_upper_bounds(
                        unit_vectors @ unit_vectors.T, radii[:, None] + radii
                    ),
                    1,
                )
                cosines += cosines.T - 2 * np.eye(len(unit_vectors))
                non_link_cosines = np.sort(
                    np.where(cosines < threshold, cosines, -2), axis=1
                )
                rows, columns = np.nonzero(
                    cosines >= np.maximum(non_link_cosines[:, -list_size:][:, :1], -1)
                )
                yield pa.record_batch(
                    _make_candidate_edges(
                        nodes[rows], nodes[columns], cosines[rows, columns]
                    )
                )

        projected = with_projection_codes(
            self.nodes.select("node", "space", "vector", "radius"), trees, seed
        )
        exploded = projected.selectExpr("*", "posexplode(codes) AS (tree, code)")
        forests = exploded.selectExpr(
            "concat(tree, ':', space) AS forest", "code", "node", "vector", "radius"
        )
        return self._accept(
            map_batches(
                forests.orderBy("forest", "code", "node"), find_leaf_neighbors, OFFER
            )
        )

    def refined(self) -> NeighborGraph:
        """Run one NN-descent iteration. Each vector is shuffled once to each block of pivots that needs it."""
        threshold = self.threshold
        non_links = self.edges.filter(f"NOT {self.is_link}")
        rank_sql = "row_number() OVER (PARTITION BY neighbor ORDER BY cosine DESC, node) AS place"
        reverse_edges = (
            non_links.selectExpr("*", rank_sql)
            .filter(f"place <= {self.list_size}")
            .drop("place")
            .union(self.links)
        )
        pivot_edges = reverse_edges.selectExpr(
            "node", "neighbor AS pivot", "fresh", "active"
        ).union(non_links.selectExpr("neighbor", "node", "fresh", "active"))
        by_block = pivot_edges.repartition("node").groupBy(
            "node", F.expr(f"pivot DIV {BLOCK_NODES} AS block")
        )
        is_full = f"count(*) >= {self._capacity(f'count_if({self.is_link})')}"
        min_cosines = self.edges.groupBy("node").agg(
            F.expr(f"IF({is_full}, min(cosine), -2D) AS floor")
        )
        pivot_neighbors = (
            by_block.agg(F.expr("collect_list(struct(pivot, fresh, active)) AS visits"))
            .join(min_cosines, "node")
            .join(self.nodes.select("node", "vector", "radius"), "node")
        )

        def join_block(block: pa.Table) -> pa.Table:
            return _local_join(
                block.sort_by("node").combine_chunks().to_batches()[0], threshold
            )

        return self._accept(
            pivot_neighbors.groupBy("block").applyInArrow(join_block, OFFER)
        )

    def _capacity(self, link_count_sql: str) -> str:
        return f"IF({link_count_sql} < {self.list_size}, {self.list_size}, {link_count_sql} + {self.list_size})"

    def _accept(self, new_edges: DataFrame) -> NeighborGraph:
        """Merge candidate edges into the neighbor lists, growing any list that is full of links."""
        candidates = new_edges.selectExpr("*", "true AS fresh")
        if self.edges is not None:
            candidates = candidates.union(
                self.edges.selectExpr("node", "neighbor", "cosine", "false")
            )
        by_edge = candidates.repartition("node").groupBy("node", "neighbor")
        # Sort links first, in hash order, to distribute the active ones evenly across a clique.
        order_by = f"NOT {self.is_link}, IF({self.is_link}, hash(node, neighbor), -cosine), neighbor"
        ranked = by_edge.agg(
            F.expr("max(cosine) AS cosine"), F.expr("every(fresh) AS fresh")
        ).selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY node ORDER BY {order_by}) AS place",
            f"count_if({self.is_link}) OVER (PARTITION BY node ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) AS links",
        )
        top_edges = ranked.filter(f"place <= {self._capacity('links')}")
        active_sql = f"place <= {self.list_size} OR NOT {self.is_link} AS active"
        return replace(
            self,
            edges=materialize(
                top_edges.selectExpr("node", "neighbor", "cosine", "fresh", active_sql)
            ),
        )


def _make_candidate_edges(
    nodes: np.ndarray, neighbors: np.ndarray, cosines: np.ndarray
) -> dict[str, np.ndarray]:
    return {"node": nodes, "neighbor": neighbors, "cosine": cosines}


def _local_join(block: pa.RecordBatch, threshold: float) -> pa.Table:
    """Compare the neighbors of each pivot in a block, and return the pairs that would improve either neighbor list."""
    nodes = block["node"].to_numpy()
    radii = block["radius"].to_numpy()
    unit_vectors = normalize_vectors(block["vector"])
    min_cosines = np.minimum(block["floor"].to_numpy(), threshold) - 1e-12
    pivots, fresh, active = (
        field.to_numpy(zero_copy_only=False)
        for field in block["visits"].flatten().flatten()
    )
    order = np.argsort(pivots, kind="stable")
    node_indices = pc.list_parent_indices(block["visits"]).to_numpy()[order]
    pivots = pivots[order]
    fresh = fresh[order]
    active = active[order]

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.minimum(left, right) * len(nodes) + np.maximum(left, right)

    candidate_pairs = [np.empty(0, np.int64)]
    n_buffered = 0
    for group in slice_by_key(pivots):
        if fresh[group].any():
            neighbors = node_indices[group]
            active_neighbors = node_indices[group][active[group]]
            is_new = fresh[group][active[group], None] | fresh[group]
            cosines = cosine_upper_bounds(
                unit_vectors[active_neighbors] @ unit_vectors[neighbors].T,
                radii[active_neighbors, None] + radii[neighbors],
            )
            is_better = cosines >= np.minimum(
                min_cosines[active_neighbors, None], min_cosines[neighbors]
            )
            rows, columns = np.nonzero(
                is_new & is_better & (active_neighbors[:, None] != neighbors)
            )
            candidate_pairs.append(
                encode_pairs(active_neighbors[rows], neighbors[columns])
            )
            if (n_buffered := n_buffered + len(rows)) > HELD_PAIRS:
                candidate_pairs = [_distinct(candidate_pairs)]
                n_buffered = 0

    pivot_indices = np.minimum(np.searchsorted(nodes, pivots), len(nodes) - 1)
    existing_pairs = _distinct(
        [encode_pairs(pivot_indices, node_indices)[nodes[pivot_indices] == pivots]]
    )
    left, right = np.divmod(
        np.setdiff1d(_distinct(candidate_pairs), existing_pairs, assume_unique=True),
        len(nodes),
    )
    cosines = np.empty(len(left))
    for start in range(0, len(left), PAIRS_AT_ONCE):
        chunk = slice(start, start + PAIRS_AT_ONCE)
        cosines[chunk] = np.vecdot(
            unit_vectors[left[chunk]], unit_vectors[right[chunk]]
        )
    cosines = cosine_upper_bounds(cosines, radii[left] + radii[right])
    return pa.table(
        _make_candidate_edges(
            nodes[np.append(left, right)],
            nodes[np.append(right, left)],
            np.tile(cosines, 2),
        )
    )


def _distinct(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[np.diff(values, prepend=-1) != 0]
