"""Clustering of near-duplicate pairs into connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.components import find_connected_components
from wardlight.operators.joins import lookup_join
from wardlight.session import materialize

LINK = "one long, other long"
HELD_LINKS = 1 << 20


def with_component_leader(
    nodes_df: DataFrame, edges_df: DataFrame, order: str
) -> DataFrame:
    """Add a ``leader`` column with the minimum of the ``order`` column in each node's connected component.

    ``nodes_df`` is read twice and must have one row per ``node``.
    """
    roots_df = find_connected_components(materialize(edges_df))
    members_df = roots_df.union(roots_df.select("root", "root").distinct())
    connected_df = materialize(nodes_df.select("node", order).join(members_df, "node"))
    leaders_df = connected_df.groupBy("root").agg(F.min(order).alias("leader"))
    node_leaders_df = lookup_join(
        connected_df, leaders_df, "root", spread_by="node"
    ).select("node", "leader")
    return nodes_df.join(node_leaders_df, "node", "left").withColumn(
        "leader", F.coalesce("leader", order)
    )


def sparsify_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce ``(2, n)`` edge arrays while preserving connectivity. A clique keeps one edge per non-root node."""
    buffer = [np.empty((2, 0), np.int64)]
    edge_count = 0
    for edges in edge_batches:
        buffer.append(edges)
        edge_count += edges.shape[1]
        if edge_count > HELD_LINKS:
            buffer = [_to_star_edges(np.hstack(buffer))]
            edge_count = buffer[0].shape[1]
            if 2 * edge_count > HELD_LINKS:
                yield pa.record_batch(list(buffer[0]), ["one", "other"])
                buffer, edge_count = [buffer[0][:, :0]], 0
    yield pa.record_batch(list(_to_star_edges(np.hstack(buffer))), ["one", "other"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
