"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, a path
of n nodes converges in about log n iterations, and a node's neighbors are never collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import lookup_join
from wardlight.session import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-root node, where ``root`` is the smallest node in its component.

    The first two columns of ``edges`` are the endpoints of undirected edges. The input is read several times,
    so it should be materialized.
    """
    src, dst = edges.columns[:2]
    current_edges = edges.filter(f"{src} != {dst}").selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    )
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")


def _find_min_neighbors(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.expr(f"high AS {node_alias}")).agg(
        F.min(edges["low"]).alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's smallest lower neighbor, if it has one."""
    joined = lookup_join(
        edges, _find_min_neighbors(edges, "low"), "low", "left", spread_by="high"
    )
    return materialize(joined.selectExpr("high", "coalesce(smallest, low) AS low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbors to the smallest of those neighbors."""
    joined = lookup_join(
        edges, _find_min_neighbors(edges, "high"), "high", spread_by="low"
    )
    return joined.selectExpr(
        "IF(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with a single edge to a root."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(is_high) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
