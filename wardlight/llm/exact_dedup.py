"""Exact deduplication using a cuckoo filter index of document digests.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. Indexing
their SHA-256 digests identifies those that occur more than once. The candidate texts are then grouped by digest and
compared in full, so a hash collision cannot merge different texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal
from wardlight.llm.batches import to_binary_array, map_batches, get_bytes_and_offsets
from wardlight.llm.corpus import (
    ROW_KEY,
    select_id_and_text,
    filter_kept_rows,
    repartition_if_small,
    sanitize_text,
)
from wardlight.llm.cuckoo import KEY_WORDS, CuckooFilter
from wardlight.operators.joins import Salt, lookup_join
from wardlight.session import materialize

# Matches any whitespace run except a single space, which is already normalized.
UNEVEN_SPACE = r"\s(?:\s+|(?<! ))"

SLOTS = (
    "shard int, buckets long, slot long, fingerprint int, digest binary, copies long"
)
SHARD_DIGESTS = 200_000
# Broadcast up to this many hits (8 bytes each) so only their texts are shuffled. Above it, all texts are shuffled.
MAX_BROADCAST_HITS = 1 << 21


@dataclass(frozen=True)
class DigestIndex:
    """An index of the current documents' digests, partitioned across ``shards`` cuckoo filters.

    ``slots`` is a DataFrame with one row per occupied slot; save it along with ``shards`` to persist the index. The
    index is immutable, so each update returns a new instance. Only digests are shuffled, with counts pre-aggregated
    per batch. ``text_column`` is the only column read from input documents.
    """

    slots: DataFrame
    shards: int
    text_column: str = "text"

    @classmethod
    def empty(
        cls, spark: SparkSession, expected_documents: int, text_column: str = "text"
    ) -> DigestIndex:
        """Create an empty index sized for ``expected_documents``. Shards grow automatically if there are more."""
        shards = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(expected_documents / SHARD_DIGESTS),
        )
        return cls(spark.createDataFrame([], SLOTS).limit(0), shards, text_column)

    def insert(self, docs: DataFrame) -> DigestIndex:
        """Return a new index with the digest count incremented for each row of ``docs``."""
        return self._changed(docs, CuckooFilter.insert)

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Return a new index with the digest count decremented for each row of ``docs``, ignoring unindexed texts."""
        return self._changed(docs, CuckooFilter.delete)

    def probe(self, docs: DataFrame) -> DataFrame:
        """Return ``digest, copies`` for each distinct text in ``docs`` that is present in the index."""

        def probe_shard(rows: pa.Table) -> pa.Table:
            cuckoo_filter, keys, _ = _restore_filter(rows)
            slots = cuckoo_filter.find(keys)
            return _serialize_filter(rows, cuckoo_filter, np.unique(slots[slots >= 0]))

        return self._in_shards(docs, probe_shard).select("digest", "copies")

    def _changed(
        self,
        docs: DataFrame,
        update_fn: Callable[[CuckooFilter, np.ndarray, np.ndarray], None],
    ) -> DigestIndex:
        def update_shard(rows: pa.Table) -> pa.Table:
            cuckoo_filter, keys, copies = _restore_filter(rows)
            update_fn(cuckoo_filter, keys, copies)
            return _serialize_filter(
                rows, cuckoo_filter, np.flatnonzero(cuckoo_filter.fingerprints)
            )

        return DigestIndex(
            materialize(self._in_shards(docs, update_shard)),
            self.shards,
            self.text_column,
        )

    def _in_shards(
        self, docs: DataFrame, shard_fn: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard's slots together with the digests of ``docs`` that hash to that shard."""
        texts = repartition_if_small(
            docs.select(sanitize_text(self.text_column).alias("text"))
        )
        digest_counts = map_batches(
            _with_digest(texts).select("digest"),
            _count_digests,
            "digest binary, copies long",
        )
        incoming = digest_counts.selectExpr(
            "*", f"int(pmod(xxhash64(digest), {self.shards})) AS shard"
        )
        return (
            self.slots.unionByName(incoming, allowMissingColumns=True)
            .groupBy("shard")
            .applyInArrow(shard_fn, SLOTS)
        )


def find_exact_duplicates(
    docs: DataFrame,
    index: DigestIndex | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, digest, row_key`` for each row of ``docs``.

    The row with the smallest ID in each duplicate group is kept. If provided, ``index`` must contain all of ``docs``;
    otherwise one is built. Duplicate groups are aggregated map-side, and the largest are salted.

    Null text is treated as empty, and long texts are compared in full. Null IDs sort last. Rows with the same ID and
    text each count towards ``group_size`` and get the same result. Empty input produces empty output.
    """
    index = index or DigestIndex.empty(
        docs.sparkSession, docs.count(), text_column
    ).insert(docs)
    duplicate_digests = index.slots.filter("copies > 1").selectExpr(
        "digest", "true AS is_hit"
    )
    get_salt = cache(lambda: Salt.find(index.slots, ["digest"], weight="copies")[0])

    rows = _with_digest(
        repartition_if_small(
            select_id_and_text(docs, id_column, text_column)
        ).selectExpr(f"{ROW_KEY} AS row_key", "text")
    )
    if duplicate_digests.count() <= MAX_BROADCAST_HITS:
        buckets = duplicate_digests.selectExpr(
            "xxhash64(digest) AS bucket", "is_hit"
        ).distinct()
        flagged = rows.withColumn("bucket", F.xxhash64("digest")).join(
            F.broadcast(buckets), "bucket", "left"
        )
    else:
        flagged = lookup_join(
            rows,
            duplicate_digests,
            "digest",
            "left",
            spread_by="row_key",
            salt_from=get_salt,
        )
    materialized = materialize(
        flagged.selectExpr("row_key", "digest", "IF(is_hit, content, NULL) AS content")
    )

    candidates = materialized.filter("content IS NOT NULL")
    groups = candidates.groupBy("digest", "content").agg(
        F.expr("min(row_key) leader"), F.expr("count(*) group_size")
    )
    verified = lookup_join(
        candidates,
        groups,
        ["digest", "content"],
        spread_by="row_key",
        salt_from=get_salt,
    )
    unique_rows = materialized.filter("content IS NULL").selectExpr(
        "*", "row_key AS leader", "1L AS group_size"
    )
    return unique_rows.unionByName(verified).selectExpr(
        "row_key.doc_id",
        "leader.doc_id AS keep_id",
        "group_size",
        "row_key = leader AS kept",
        "digest",
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per distinct text, preserving all columns."""
    return filter_kept_rows(
        docs,
        find_exact_duplicates(docs, id_column=id_column, text_column=text_column),
        id_column,
        text_column,
    )


def _with_digest(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with whitespace-normalized ``content`` and its SHA-256 ``digest``."""
    normalized = texts.withColumn(
        "content", F.expr(f"regexp_replace(text, {literal(UNEVEN_SPACE)}, ' ')")
    )
    return normalized.withColumn("digest", F.unhex(F.sha2("content", 256))).drop("text")


def _count_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            batch["digest"].value_counts().flatten(), ["digest", "copies"]
        )


def _extract_keys(rows: pa.Table) -> np.ndarray:
    return (
        get_bytes_and_offsets(rows["digest"].combine_chunks())[0]
        .view("<u8")
        .reshape(-1, KEY_WORDS)
    )


def _restore_filter(rows: pa.Table) -> tuple[CuckooFilter, np.ndarray, np.ndarray]:
    """Deserialize a shard's filter and return it with the incoming keys and their counts."""
    stored = rows.filter(rows["slot"].is_valid())
    incoming = rows.filter(rows["slot"].is_null())
    cuckoo_filter = CuckooFilter(stored["buckets"][0].as_py() if len(stored) else 1)
    slots = stored["slot"].to_numpy()
    cuckoo_filter.fingerprints[slots] = stored["fingerprint"].to_numpy()
    cuckoo_filter.keys[slots] = _extract_keys(stored)
    cuckoo_filter.copies[slots] = stored["copies"].to_numpy()
    return cuckoo_filter, _extract_keys(incoming), incoming["copies"].to_numpy()


def _serialize_filter(
    shard: pa.Table, cuckoo_filter: CuckooFilter, slots: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(slots)),
            "buckets": np.full(len(slots), cuckoo_filter.buckets),
            "slot": slots,
            "fingerprint": cuckoo_filter.fingerprints[slots].astype(np.int32),
            "digest": to_binary_array(
                cuckoo_filter.keys[slots].ravel(), KEY_WORDS * np.arange(len(slots) + 1)
            ).cast(pa.binary()),
            "copies": cuckoo_filter.copies[slots],
        }
    )
