"""Streaming jobs that maintain the latest version of each encounter and the continuity metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.continuity.incremental import CHANGE_COLUMNS, MonthlyContinuity
from wardlight.schema import ENCOUNTER_FEED, FACT_ENCOUNTERS
from wardlight.session import run_concurrently
from wardlight.sources.batches import AppendTable, UpsertTable
from wardlight.sources.feed import (
    LATEST_VERSION_SQL,
    get_changes_with_key,
    get_changes_without_key,
)
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, open_tables
from wardlight.streaming.runner import REPLAY_BATCHES, feed_stream, run_stream


def encounter_upsert_stream(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    landing: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each encounter in the feed into ``encounters_current`` and return the table.

    The highest change id wins, regardless of late or duplicate delivery. Changes without a key are quarantined.
    """
    store = Store.open(spark, schema)
    name = "encounters_current"
    ddl = f"change_id bigint, {FACT_ENCOUNTERS.ddl}"
    comment = "The newest version of every fed encounter."
    target = UpsertTable(store, name, ddl, comment, LATEST_VERSION_SQL)
    quarantine = AppendTable(
        store,
        f"{name}_quarantine",
        ENCOUNTER_FEED.ddl,
        "Changes without an encounter id.",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates = get_changes_with_key(batch_df).selectExpr(
            "change_id", *FACT_ENCOUNTERS.columns
        )
        run_concurrently(
            spark,
            [
                partial(target.upsert, batch_id, updates),
                partial(quarantine.append, batch_id, get_changes_without_key(batch_df)),
            ],
        )

    run_stream(
        store,
        name,
        feed_stream(store, open_tables(spark, source), landing, batches),
        process_batch,
        every,
    )
    return target.read()


def continuity_stream(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    landing: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Maintain PCP continuity for the feed's encounters in ``continuity_by_region_month`` and return the table.

    Only the latest version of each encounter is counted: a correction retracts the previous version.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    metrics = MonthlyContinuity(store, tables, "continuity_by_region_month", "region")
    stream = feed_stream(store, tables, landing, batches).selectExpr(*CHANGE_COLUMNS)
    run_stream(
        store,
        metrics.name,
        stream,
        lambda batch_df, batch_id: metrics.apply(batch_id + 1, batch_df),
        every,
    )
    return metrics.settle()
