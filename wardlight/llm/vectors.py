"""NumPy vector utilities and random projection codes for locality-sensitive ordering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wardlight.llm.batches import expand_run_lengths, map_batches

CODE_BITS = 62


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors into rows of a float64 matrix, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)))
    matrix[expand_run_lengths(lengths)] = pc.list_flatten(vectors).to_numpy()
    # Scaling by a power of two is exact and prevents overflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def cosine_upper_bounds(cosines: np.ndarray, radius_sums: np.ndarray) -> np.ndarray:
    """Return the maximum cosine similarity between points in two balls, given their center cosine and summed radii."""
    has_radius = radius_sums > 0
    cosines[has_radius] = np.cos(
        np.maximum(cosines_to_angles(cosines[has_radius]) - radius_sums[has_radius], 0)
    )
    return cosines


def with_projection_codes(vectors: DataFrame, trees: int, seed: int) -> DataFrame:
    """Add ``codes``: one bit code per random projection tree, recording which side of each hyperplane ``vector`` is on.

    Sorting by a code groups the vectors by leaf of that tree, at any depth.
    """

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = normalize_vectors(batch["vector"])
            codes = []
            for tree in range(trees):
                hyperplanes = np.random.default_rng([seed, tree]).standard_normal(
                    (unit_vectors.shape[1], CODE_BITS)
                )
                codes.append(
                    (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(CODE_BITS))
                )
            offsets = trees * np.arange(len(batch) + 1)
            yield batch.append_column(
                "codes",
                pa.ListArray.from_arrays(offsets, np.stack(codes, axis=1).ravel()),
            )

    return map_batches(
        vectors, project_batches, f"{vectors.schema.toDDL()}, codes array<long>"
    )
