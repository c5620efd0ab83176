"""Near-duplicate detection using SimHash with exact, tiled fingerprint comparison.

Distinct fingerprints are sorted by popcount and split into tiles. The popcount difference is a lower bound on the
Hamming distance, so most tile pairs are pruned without being read, and the rest are compared using XOR and popcount.
Each task emits only a spanning forest of the edges it finds.

To scale to billions of documents, large inputs are bucketed first. No edges are lost: if the 64 bits are split into
``radius + n`` blocks, any two fingerprints within the radius match on at least ``n`` blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    expand_run_lengths,
    map_batches,
    map_slices,
    lengths_to_offsets,
    get_bytes_and_offsets,
    rebatch_by_group,
)
from wardlight.llm.clusters import LINK, sparsify_edges, with_component_leader
from wardlight.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    filter_kept_rows,
    repartition_if_small,
)
from wardlight.llm.words import split_words
from wardlight.operators.joins import lookup_join
from wardlight.session import materialize

SEED = 42
SHINGLE_BATCH_SIZE = 1 << 14
TILE_FINGERPRINTS = 8192
STRIP_FINGERPRINTS = 8
MAX_AGREEING_BLOCKS = 3

BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_simhash_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    radius: int = 4,
    bucket_size: int = 1 << 19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, kept, row_key`` for each row of ``docs``.

    Fingerprints within Hamming distance ``radius`` are connected. The smallest id in each connected component is its
    ``component_id`` and is marked ``kept``. ``bucket_size`` only affects the query plan; the result is always exact.

    Null or blank texts have fingerprint 0 and are matched like any other. Long texts are not truncated. Null ids sort
    last, and rows with the same id and text get the same result. Empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 <= radius < 32:
        raise ValueError(
            "A shingle needs a word, and the radius must lie between 0 and 31."
        )

    def fingerprint_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.drop_columns("text").append_column(
            "node", pa.array(fingerprints(batch["text"], shingle_words))
        )

    texts = repartition_if_small(
        select_id_and_text(docs, id_column, text_column)
    ).selectExpr(f"{ROW_KEY} AS row_key", "text")
    hashed = materialize(
        map_slices(
            texts,
            fingerprint_batch,
            f"row_key {dict(texts.dtypes)['row_key']}, node long",
        )
    )
    nodes = materialize(hashed.groupBy("node").agg(F.expr("min(row_key) AS first_row")))
    leaders = with_component_leader(
        nodes, link_similar_fingerprints(nodes, radius, bucket_size), "first_row"
    )
    return lookup_join(hashed, leaders, "node", spread_by="row_key").selectExpr(
        "row_key.doc_id",
        "node AS fingerprint",
        "leader.doc_id AS component_id",
        "row_key = leader AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **options: int,
) -> DataFrame:
    """Keep exactly one row of ``docs``, with all columns, per component from :func:`find_simhash_duplicates`."""
    dedup_results = find_simhash_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return filter_kept_rows(docs, dedup_results, id_column, text_column)


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    data, offsets = get_bytes_and_offsets(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    text_bytes = data.tobytes()
    rows, positions = expand_run_lengths(
        np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    )
    first_words = lengths_to_offsets(word_counts)[rows] + positions
    starts = offsets[first_words]
    stops = offsets[first_words + np.minimum(word_counts, shingle_words)[rows]] - 1

    bit_counts = np.zeros((len(texts), 8, 8))
    for start in range(0, len(rows), SHINGLE_BATCH_SIZE):
        batch = slice(start, start + SHINGLE_BATCH_SIZE)
        shingles = [
            text_bytes[begin:end]
            for begin, end in zip(starts[batch].tolist(), stops[batch].tolist())
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        first, last = rows[batch][[0, -1]]
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histogram = np.bincount(
                256 * (rows[batch] - first) + values, minlength=256 * (last - first + 1)
            )
            bit_counts[first : last + 1, byte_index] += (
                histogram.reshape(-1, 256) @ BITS_OF_BYTE
            )
    majority = (
        2 * bit_counts.reshape(-1, 64)
        > np.bincount(rows, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def link_similar_fingerprints(
    nodes: DataFrame, radius: int, bucket_size: int, tile_size: int = TILE_FINGERPRINTS
) -> DataFrame:
    """Return edges over the distinct ``node`` fingerprints with the connectivity of all pairs within ``radius``."""

    def build_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in rebatch_by_group(batches, "bucket", tile_size):
            columns = (
                tile["bucket"][:1],
                tile["ones"][:1],
                tile["ones"][-1:],
                [tile["node"].to_numpy().tobytes()],
            )
            yield pa.record_batch(list(columns), ["bucket", "fewest", "most", "nodes"])

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*batch.columns))
        array_pairs = (
            [np.frombuffer(tile.as_py(), np.uint64) for tile in pair] for pair in pairs
        )
        return sparsify_edges(
            edges
            for left, right in array_pairs
            for edges in _compare_tiles(left, right, radius)
        )

    masks = _bucket_masks(nodes.count(), radius, bucket_size)
    bucket_exprs = ", ".join(
        f"xxhash64({index}, node & {mask}L)" for index, mask in enumerate(masks)
    )
    bucketed = nodes.selectExpr(
        f"explode(array({bucket_exprs})) AS bucket", "bit_count(node) AS ones", "node"
    )
    schema = "bucket long, fewest int, most int, nodes binary"
    raw_tiles = map_batches(
        bucketed.orderBy("bucket", "ones", "node"), build_tiles, schema
    )
    tiles = materialize(raw_tiles.withColumn("tile", F.monotonically_increasing_id()))

    other_tiles = tiles.toDF(*(f"other_{column}" for column in tiles.columns))
    popcount_filter = (
        f"fewest - other_most <= {radius} AND other_fewest - most <= {radius}"
    )
    pairs = tiles.join(
        other_tiles,
        F.expr(f"bucket = other_bucket AND tile <= other_tile AND {popcount_filter}"),
    )
    # Pair tile ids first, then join the fingerprints on tile id so they are not shuffled by bucket, avoiding skew.
    pairs_with_nodes = (
        pairs.select("tile", "other_tile")
        .join(tiles.select("tile", "nodes").hint("merge"), "tile")
        .join(
            other_tiles.select("other_tile", "other_nodes").hint("merge"), "other_tile"
        )
    )
    return map_batches(
        pairs_with_nodes.select("nodes", "other_nodes"), compare_tile_pairs, LINK
    )


def _bucket_masks(num_nodes: int, radius: int, bucket_size: int) -> list[int]:
    """Return the fewest bit masks giving buckets of about ``bucket_size``. Pairs within ``radius`` share a bucket."""
    masks = [0]
    for matching in range(1, MAX_AGREEING_BLOCKS + 1):
        if num_nodes >> min(mask.bit_count() for mask in masks) <= bucket_size:
            break
        blocks = [
            sum(1 << bit for bit in range(first, 64, radius + matching))
            for first in range(radius + matching)
        ]
        masks = [sum(subset) for subset in combinations(blocks, matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compare_tiles(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield pairs within ``radius`` across two tiles, comparing cache-sized strips and pruning by popcount."""
    left_pop, right_pop = (
        np.bitwise_count(tile).astype(np.int64) for tile in (left, right)
    )
    starts = np.searchsorted(right_pop, left_pop - radius)
    ends = np.searchsorted(right_pop, left_pop + radius, "right")
    for start in range(0, len(left), STRIP_FINGERPRINTS):
        strip = left[start : start + STRIP_FINGERPRINTS]
        candidates = right[starts[start] : ends[start + len(strip) - 1]]
        distances = np.bitwise_count(strip[:, None] ^ candidates)
        if distances.min(initial=64) <= radius:
            rows, columns = np.nonzero(distances <= radius)
            yield np.stack([strip[rows], candidates[columns]]).view(np.int64)
