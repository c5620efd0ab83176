"""Helpers for running checkpointed streaming queries and reading the feed as a stream."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardlight.schema import ENCOUNTER_FEED
from wardlight.sources import files
from wardlight.sources.feed import get_unprocessed_changes
from wardlight.sources.store import Store
from wardlight.sources.tables import Tables

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000

# By default a file source skips files that are a week older than the newest it has seen.
SOURCE_OPTIONS = {"maxFileAge": "36500d", "maxFilesPerTrigger": MAX_FILES_PER_BATCH}


def run_stream(
    store: Store,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> None:
    """Run ``process_batch`` on each available micro-batch, or poll at the interval ``every`` until stopped.

    The checkpoint is saved in the store under ``name``. On restart, Spark replays the unfinished batch with the
    same id and the same rows.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .queryName(f"{store.schema}.{name}")
        .option("checkpointLocation", store.folder(f"progress/{name}"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def feed_stream(
    store: Store, tables: Tables, landing: str | None, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the Parquet files that arrive in ``landing`` using the feed's declared schema.

    Without a landing folder, rows added to ``encounter_feed`` since the last run are copied to a new ``wave-<n>``
    folder in the store and replayed in about ``num_batches`` micro-batches.
    """
    reader = store.spark.readStream.schema(ENCOUNTER_FEED.ddl).options(**SOURCE_OPTIONS)
    if landing:
        return reader.parquet(landing)
    landing = store.folder("feed_replay")
    files_per_batch = math.ceil(
        _land_wave(tables[ENCOUNTER_FEED.name], landing, num_batches) / num_batches
    )
    reader = reader.option(
        "maxFilesPerTrigger", min(max(files_per_batch, 1), MAX_FILES_PER_BATCH)
    )
    return reader.parquet(landing, recursiveFileLookup=True)


def _land_wave(feed: DataFrame, landing: str, num_batches: int) -> int:
    """Write any ``feed`` rows not yet in ``landing`` as a new wave, and return the latest wave's file count."""
    spark = feed.sparkSession
    files.make_folder(spark, landing)
    if wave_count := len(files.glob_paths(spark, landing, "wave-*")):
        feed = get_unprocessed_changes(
            feed,
            spark.read.schema(ENCOUNTER_FEED.ddl).parquet(
                landing, recursiveFileLookup=True
            ),
        )
    if row_count := feed.count():
        wave_count += 1
        writer = feed.write.format("parquet").option(
            "maxRecordsPerFile", math.ceil(row_count / num_batches)
        )
        files.write_folder_atomically(spark, writer, landing, f"wave-{wave_count}")
    return len(files.glob_paths(spark, landing, f"wave-{wave_count}/*.parquet"))
