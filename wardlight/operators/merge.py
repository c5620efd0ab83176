"""Upserts for tables without ``MERGE`` support, in two steps so that a no-op merge writes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.groups import latest_per_key
from wardlight.operators.joins import estimate_size_bytes, is_small
from wardlight.session import shuffle_partitions

REPLACES_COLUMN = "_replaces"
# Maximum size of change files per task for which the keys fit in an in-memory hash table.
HASH_JOIN_FILE_BYTES = 64 << 20


def select_latest_changes(
    target_df: DataFrame, changes_df: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return the latest change for each key, unless the target already has that version or a later one.

    ``target_df`` has the columns of ``changes_df`` plus ``merge_action``. Only its key, version and
    ``merge_action`` are read; the version is null in rows that have never been changed. A change is labelled
    ``updated`` if its key existed before any merge, and ``inserted`` otherwise, so the result is independent of
    how the changes are batched. ``REPLACES_COLUMN`` indicates whether the key is currently in the target.
    """
    existing_df = target_df.select(key, version_col, "merge_action")
    change_keys_df = changes_df.select(key)
    existing_df = existing_df.join(
        (
            F.broadcast(change_keys_df)
            if is_small(changes_df)
            else _with_shuffle_hash_hint(change_keys_df.distinct())
        ),
        key,
        "left_semi",
    )
    versions_df = existing_df.groupBy(key).agg(
        F.max(version_col).alias("_held"),
        F.expr("any(merge_action != 'inserted') AS _old"),
    )
    upserts_df = (
        latest_per_key(changes_df, key, version_col)
        .join(versions_df, key, "left")
        .filter(f"({version_col} <= _held) IS NOT TRUE")
    )
    action_expr = "IF(_old, 'updated', 'inserted') AS merge_action"
    return upserts_df.selectExpr(
        *changes_df.columns, action_expr, f"_old IS NOT NULL AS {REPLACES_COLUMN}"
    )


def apply_changes(
    target_df: DataFrame, upserts_df: DataFrame, key: str, *, broadcast: bool = False
) -> DataFrame:
    """Upsert into the target, replacing all rows with a matching key. Other rows are kept, including duplicates.

    Only the keys of upserts that replace a row are joined. The target is not shuffled if ``broadcast`` is set,
    or, regardless of the number of keys, if it is bucketed by ``key``.
    """
    replaced_keys_df = upserts_df.filter(REPLACES_COLUMN).select(key)
    unchanged_df = target_df.join(
        (
            F.broadcast(replaced_keys_df)
            if broadcast
            else _with_shuffle_hash_hint(replaced_keys_df)
        ),
        key,
        "left_anti",
    )
    return unchanged_df.unionByName(upserts_df.drop(REPLACES_COLUMN))


def _with_shuffle_hash_hint(keys_df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if each partition of ``keys_df`` fits in memory, to avoid sorting the target."""
    fits_in_memory = estimate_size_bytes(
        keys_df
    ) <= HASH_JOIN_FILE_BYTES * shuffle_partitions(keys_df.sparkSession)
    return keys_df.hint("shuffle_hash") if fits_in_memory else keys_df
