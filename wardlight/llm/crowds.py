"""Collapse dense clusters of near-identical vectors to avoid generating a quadratic number of pairs.

Vectors within half the threshold angle of a common centroid are all linked to one another, so the neighbor search
can treat such a cluster as a single ball with a radius. For most candidate pairs of balls, the triangle inequality
guarantees that all members are linked. Only the remaining pairs need member comparisons, in tiles that return counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import map_batches, rebatch_by_group
from wardlight.llm.vectors import (
    cosines_to_angles,
    normalize_vectors,
    with_projection_codes,
)
from wardlight.operators.joins import lookup_join
from wardlight.operators.ordering import with_position
from wardlight.session import materialize

LEAF_NODES = 512
MIN_CROWD = 64
TILE_VECTORS = 512
# Tolerance for floating-point error in arccos.
ANGLE_MARGIN = 1e-6

_NODE_COLUMNS = ("node", "space", "vector", "radius", "size", "copies", "first_id")


@dataclass(frozen=True)
class VectorClusters:
    """Distinct ``vectors`` and the graph ``nodes`` that represent them.

    Both DataFrames have ``space``, ``vector``, ``copies`` and ``first_id``. ``nodes`` also has a ``node`` ID, an
    angular ``radius`` and a ``size`` (number of distinct vectors); most nodes are a single vector with radius 0.
    ``vectors`` also has a ``member`` ID and the ``node`` that the vector is assigned to.
    """

    nodes: DataFrame
    vectors: DataFrame
    threshold: float

    @classmethod
    def of(cls, vectors: DataFrame, threshold: float) -> VectorClusters:
        """Collapse dense clusters within the leaves of successive random projection trees until no leaf is dense.

        Similar vectors get nearby IDs, so they tend to be colocated in the same task later.
        """
        max_radius = math.acos(threshold) / 2 - 2 * ANGLE_MARGIN

        def cluster_leaf(leaf: pa.Table) -> pa.Table:
            batches = leaf.sort_by("position").select(_NODE_COLUMNS).to_batches()
            return pa.Table.from_batches(
                _collapse_clusters(batch, max_radius)
                for batch in rebatch_by_group(batches, "space", len(leaf))
            )

        def with_tree_position(df: DataFrame, seed: int) -> DataFrame:
            return with_position(
                with_projection_codes(df, trees=1, seed=seed),
                ["space", "codes", "xxhash64(vector)"],
            )

        ordered = with_tree_position(vectors, 0).selectExpr(
            "*", "position AS node", "0D AS radius", "1L AS size"
        )
        nodes = singletons = materialize(ordered.select(*_NODE_COLUMNS))
        merge_mappings = []
        while True:
            leaves = ordered.selectExpr(
                "*", f"position DIV {LEAF_NODES} AS leaf"
            ).groupBy("leaf")
            clustered = materialize(
                leaves.applyInArrow(
                    cluster_leaf, f"{singletons.schema.toDDL()}, parts array<long>"
                )
            )
            if not (
                max_merged_nodes := clustered.selectExpr("max(size(parts))").first()[0]
            ):
                break
            nodes = clustered.drop("parts")
            merge_mappings.append(
                clustered.selectExpr("explode(parts) AS node", "node AS crowd")
            )
            if max_merged_nodes < MIN_CROWD:
                break
            ordered = with_tree_position(nodes, seed=len(merge_mappings))

        def reassign_members(assignments: DataFrame, mapping: DataFrame) -> DataFrame:
            joined = lookup_join(
                assignments, mapping, "node", "left", spread_by="member"
            )
            return materialize(
                joined.selectExpr("member", "coalesce(crowd, node) AS node")
            )

        assignments = reduce(
            reassign_members,
            merge_mappings,
            singletons.selectExpr("node AS member", "node"),
        )
        member_vectors = singletons.withColumnRenamed("node", "member").drop(
            "radius", "size"
        )
        return cls(nodes, member_vectors.join(assignments, "member"), threshold)

    def confirmed(self, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Verify candidate ``edges``, given in both directions with ``cosine`` as an upper bound on similarity.

        Returns the ``node, neighbor`` pairs with at least one linked member pair, and the vectors with ``n_links``.
        """
        node_stats = self.nodes.select("node", "radius", "size", "copies")
        neighbor_stats = node_stats.toDF(
            "neighbor", "other_radius", "other_size", "other_copies"
        )
        max_angle_sql = "acos(least(cosine, 1)) + 2 * (radius + other_radius)"
        fully_linked_sql = f"radius + other_radius = 0 OR {max_angle_sql} < {math.acos(self.threshold) - ANGLE_MARGIN!r}D AS is_whole"
        edges_with_node_stats = lookup_join(
            edges, node_stats, "node", spread_by="neighbor"
        )
        enriched_edges = lookup_join(
            edges_with_node_stats,
            neighbor_stats,
            "neighbor",
            keys_from=edges,
            spread_by="node",
        )
        classified_edges = materialize(enriched_edges.selectExpr("*", fully_linked_sql))

        fully_linked = classified_edges.filter("is_whole")
        unverified = classified_edges.filter("NOT is_whole")
        by_node = (
            fully_linked.select("node", "other_copies")
            .union(node_stats.selectExpr("node", "copies - 1"))
            .groupBy("node")
        )
        base_counts = lookup_join(
            self.vectors,
            by_node.agg(F.expr("sum(other_copies) AS n_links")),
            "node",
            spread_by="member",
        )
        if unverified.isEmpty():
            return fully_linked.select("node", "neighbor"), base_counts
        member_matches = materialize(self._compared(unverified))
        extra_counts = member_matches.groupBy("member").agg(
            F.expr("sum(linked) AS linked")
        )
        total_counts = base_counts.join(extra_counts, "member", "left").withColumn(
            "n_links", F.expr("n_links + coalesce(linked, 0)")
        )
        return fully_linked.select("node", "neighbor").union(
            member_matches.select("node", "neighbor")
        ), total_counts.drop("linked")

    def _compared(self, pairs: DataFrame) -> DataFrame:
        """For each member of ``node``, count its matches in each tile of ``neighbor``, including exact duplicates."""
        threshold = self.threshold

        def count_matches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for node, neighbor, node_tile, neighbor_tile in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                (members, _, vectors), (_, copies, neighbor_vectors) = (
                    node_tile.values.flatten(),
                    neighbor_tile.values.flatten(),
                )
                match_counts = (
                    normalize_vectors(vectors) @ normalize_vectors(neighbor_vectors).T
                    >= threshold
                ) @ copies.to_numpy()
                columns = [
                    pa.repeat(node, len(members)),
                    pa.repeat(neighbor, len(members)),
                    members,
                    match_counts,
                ]
                yield pa.record_batch(
                    columns, ["node", "neighbor", "member", "linked"]
                ).filter(match_counts > 0)

        def tile_count_sql(size_column: str) -> str:
            return f"ceil({size_column} / {TILE_VECTORS})"

        def explode_tiles_sql(size_column: str) -> str:
            return f"explode(sequence(0L, {tile_count_sql(size_column)} - 1))"

        candidate_vectors = lookup_join(
            self.vectors,
            pairs.select("node", "size").distinct(),
            "node",
            spread_by="member",
        )
        by_tile = candidate_vectors.groupBy(
            "node", F.expr(f"pmod(xxhash64(member), {tile_count_sql('size')}) AS tile")
        )
        node_tiles = materialize(
            by_tile.agg(F.expr("collect_list(struct(member, copies, vector)) AS own"))
        )
        neighbor_tiles = node_tiles.toDF("neighbor", "other_tile", "other")
        pairs_with_node_tiles = pairs.selectExpr(
            "*", f"{explode_tiles_sql('size')} AS tile"
        ).join(node_tiles.hint("merge"), ["node", "tile"])
        exploded_pairs = pairs_with_node_tiles.selectExpr(
            "*", f"{explode_tiles_sql('other_size')} AS other_tile"
        )
        tile_pairs = exploded_pairs.join(neighbor_tiles, ["neighbor", "other_tile"])
        schema = "node long, neighbor long, member long, linked long"
        return map_batches(
            tile_pairs.select("node", "neighbor", "own", "other"), count_matches, schema
        )


def _collapse_clusters(leaf: pa.RecordBatch, max_radius: float) -> pa.RecordBatch:
    """Replace each dense cluster in ``leaf`` with a single node that lists the merged node IDs in ``parts``."""
    unit_vectors, (radii, sizes) = normalize_vectors(leaf["vector"]), (
        leaf[name].to_numpy() for name in ("radius", "size")
    )
    # In high dimensions, two points in a ball are about sqrt(2) times as far from each other as from its center.
    is_near = unit_vectors @ unit_vectors.T >= math.cos(math.sqrt(2) * max_radius)
    is_unassigned = np.ones(len(leaf), bool)
    is_seed_candidate = is_near @ sizes >= MIN_CROWD
    clusters = []
    while is_seed_candidate.any():
        is_near_seed = is_unassigned & is_near[seed_index := is_seed_candidate.argmax()]
        is_near_seed[seed_index] = True
        centroid = pa.array(
            [sizes[is_near_seed] @ unit_vectors[is_near_seed]], leaf["vector"].type
        )
        bounding_radii = (
            cosines_to_angles(unit_vectors @ normalize_vectors(centroid)[0]) + radii
        )
        in_cluster = is_unassigned & (bounding_radii <= max_radius)
        is_seed_candidate &= ~(is_near_seed | in_cluster)
        if in_cluster.sum() > 1 and sizes[in_cluster].sum() >= MIN_CROWD:
            is_unassigned &= ~in_cluster
            members = leaf.filter(in_cluster)
            clusters.append(
                {
                    name: pc.min(members[name]).as_py()
                    for name in ("node", "space", "first_id")
                }
                | {name: pc.sum(members[name]).as_py() for name in ("size", "copies")}
                | {
                    "vector": centroid[0].as_py(),
                    "radius": bounding_radii[in_cluster].max() + ANGLE_MARGIN,
                }
                | {"parts": members["node"].to_pylist()}
            )
    unclustered = leaf.append_column(
        "parts", pa.repeat(pa.scalar([], pa.list_(pa.int64())), len(leaf))
    ).filter(is_unassigned)
    return pa.concat_batches(
        [unclustered, pa.RecordBatch.from_pylist(clusters, unclustered.schema)]
    )
