"""Upsert of the feed into the fact table used by reports."""

from __future__ import annotations

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.joins import (
    broadcast_threshold,
    estimate_size_bytes,
    is_small,
    lookup_join,
)
from wardlight.operators.merge import (
    REPLACES_COLUMN,
    apply_changes,
    select_latest_changes,
)
from wardlight.schema import ENCOUNTER_FEED, FACT_ENCOUNTERS, Field, Table
from wardlight.session import (
    materialize,
    run_concurrently,
    shuffle_partitions,
    get_min_heap_bytes,
)
from wardlight.sources.feed import get_changes_with_key, get_changes_without_key
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, Tables, open_tables

# Target bucket size on disk. The writer sorts each bucket's rows, which are about ten times larger in memory.
BUCKET_BYTES = 32 << 20
# Broadcast keys may use this fraction of driver or executor memory, capped at BROADCAST_BYTES.
BROADCAST_SHARE = 1 / 8
BROADCAST_BYTES = 512 << 20
# Hash table overhead per key, excluding the key's own bytes.
KEY_OVERHEAD_BYTES = 64

# A second catalog table over the fact table's files that also exposes the merge audit columns.
MERGED = Table(
    "encounters_merged",
    "The fact table, and how each row got its values.",
    (
        *FACT_ENCOUNTERS.fields,
        Field(
            "change_id",
            "bigint",
            "The change that gave the row its values; null if none has.",
        ),
        Field(
            "merge_action",
            "string",
            "How the row got its values: kept, updated or inserted.",
        ),
    ),
)
QUARANTINE = replace(
    ENCOUNTER_FEED,
    name="encounters_merged_quarantine",
    comment="Changes without an encounter id.",
)


def encounter_merge_load(
    spark: SparkSession, source: Source, *, schema: str | None = None
) -> DataFrame:
    """Merge the feed into ``fact_encounters`` in ``schema``, and return its rows with their ``merge_action``.

    The target is the published table, so deployed views and functions reflect the load. If it does not exist, it is
    initialized from ``source``. The change with the highest id, across this and earlier loads, replaces the whole
    row. A feed with no new changes writes nothing. Changes without a key are quarantined. Raises ``ValueError``
    before writing anything if the feed's column names or types do not match the table's.

    The keys of the rows to replace are broadcast, so unchanged rows are rewritten without a shuffle. If there are too
    many keys to broadcast, a large table is bucketed by encounter id so that later merges shuffle only the feed.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    feed = tables.verified(ENCOUNTER_FEED)
    tasks = [
        partial(_merge, store, tables, get_changes_with_key(feed)),
        partial(_publish_quarantine, store, get_changes_without_key(feed)),
    ]
    return run_concurrently(spark, tasks)[0].drop("change_id")


def _merge(store: Store, tables: Tables, changes: DataFrame) -> DataFrame:
    key, (target, num_buckets) = FACT_ENCOUNTERS.key, _open_target(store, tables)
    incoming = changes.select(*FACT_ENCOUNTERS.columns, "change_id")
    upserts = materialize(select_latest_changes(target, incoming, key, "change_id"))
    if num_buckets is not None and upserts.isEmpty():
        return target
    use_broadcast = not num_buckets and _can_broadcast(
        upserts.filter(REPLACES_COLUMN), key
    )
    if not num_buckets:
        num_buckets = 0 if use_broadcast or is_small(target) else _bucket_count(target)
        target = target.repartition(num_buckets, key) if num_buckets else target
    merged_df = apply_changes(
        target,
        upserts.repartition(num_buckets, key) if num_buckets else upserts,
        key,
        broadcast=use_broadcast,
    )
    # Store the bucket count in the files' column metadata, as the catalog may not outlive the session.
    output_df = merged_df.withMetadata(key, {"buckets": num_buckets})
    return _register_merged_table(
        store,
        store.stage(replace(FACT_ENCOUNTERS, buckets=num_buckets), output_df),
        output_df,
    )


def _open_target(store: Store, tables: Tables) -> tuple[DataFrame, int | None]:
    """Return the current encounters with merge audit columns, and the bucket count (None before the first merge)."""
    name = FACT_ENCOUNTERS.name
    versions = store.versions(FACT_ENCOUNTERS.name)
    if versions and not store.has(name):
        store.reopen(FACT_ENCOUNTERS)
    if versions and (folder := store.served_version(name)):
        existing_df = store.spark.read.parquet(folder)
        if "merge_action" in existing_df.columns:
            return (
                _register_merged_table(store, folder, existing_df),
                existing_df.schema[0].metadata["buckets"],
            )
    fact = (
        Tables.in_schema(store.spark, store.schema) if store.has(name) else tables
    ).verified(FACT_ENCOUNTERS)
    return (
        fact.selectExpr("*", "bigint(NULL) AS change_id", "'kept' AS merge_action"),
        None,
    )


def _can_broadcast(rows: DataFrame, key: str) -> bool:
    """Return whether broadcast joins are enabled and the keys of ``rows`` fit within the broadcast size limit."""
    size_df = rows.selectExpr(
        f"coalesce(sum(octet_length({key}) + {KEY_OVERHEAD_BYTES}), 0)"
    )
    max_bytes = min(
        BROADCAST_SHARE * get_min_heap_bytes(rows.sparkSession), BROADCAST_BYTES
    )
    return (
        broadcast_threshold(rows.sparkSession) >= 0 and size_df.first()[0] <= max_bytes
    )


def _bucket_count(target: DataFrame) -> int:
    """Choose a bucket count from the shuffle partition count and, for file-backed data, the target bucket size."""
    spark = target.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets_for_size = (
        math.ceil(estimate_size_bytes(target) / BUCKET_BYTES)
        if target.inputFiles()
        else 0
    )
    return min(max(shuffle_partitions(spark), buckets_for_size), max_buckets)


def _register_merged_table(store: Store, folder: str, rows: DataFrame) -> DataFrame:
    store.register(FACT_ENCOUNTERS, folder, rows)
    return store.register(
        replace(MERGED, buckets=rows.schema[0].metadata["buckets"]), folder, rows
    )


def _publish_quarantine(store: Store, rejected: DataFrame) -> None:
    if (existing_df := store.reopen(QUARANTINE)) is not None:
        if rejected.exceptAll(existing_df).isEmpty():
            return
        rejected_ids = rejected.select("change_id").distinct()
        rejected = rejected.unionByName(
            lookup_join(existing_df, rejected_ids, "change_id", "left_anti")
        )
    store.publish(QUARANTINE, rejected)
