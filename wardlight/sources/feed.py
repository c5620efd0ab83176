"""Change feed of new and corrected encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.joins import lookup_join
from wardlight.session import materialize

HAS_KEY = "coalesce(trim(encounter_id) != '', false)"

# Deduplicates ``{rows}``, keeping the latest version of each encounter.
LATEST_VERSION_SQL = """
    SELECT newest.* FROM (SELECT max_by(struct(*), change_id) AS newest FROM {rows} GROUP BY encounter_id)
"""


def get_changes_with_key(changes_df: DataFrame) -> DataFrame:
    """Return changes with a non-blank ``encounter_id``."""
    return changes_df.filter(HAS_KEY)


def get_changes_without_key(changes_df: DataFrame) -> DataFrame:
    """Return changes that cannot be applied because ``encounter_id`` is null, empty or only spaces."""
    return changes_df.filter(f"NOT {HAS_KEY}")


def get_unprocessed_changes(feed_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Return the rows appended to the feed since ``processed_df`` was read from it.

    A watermark cannot detect new rows: late changes have low IDs and old dates, and redeliveries are exact duplicates.
    Instead, row counts per ``change_id`` are compared between the two inputs, which shuffles only the IDs.
    """
    deltas_df = feed_df.selectExpr("change_id", "1 AS _gained").union(
        processed_df.selectExpr("change_id", "-1")
    )
    new_counts_df = materialize(
        deltas_df.groupBy("change_id")
        .agg(F.expr("sum(_gained) AS _gained"))
        .filter("_gained > 0")
    )
    changes_df = lookup_join(feed_df, new_counts_df, "change_id").distinct()
    return changes_df.selectExpr("*", "explode(sequence(1, _gained))").select(
        feed_df.columns
    )
