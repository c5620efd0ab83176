"""Streaming data quality checks on the feed: arrival metrics and key validation."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.joins import is_small, lookup_join
from wardlight.plans.roles import with_unknown_keys
from wardlight.schema import ENCOUNTER_FEED
from wardlight.session import checkpoint, run_concurrently
from wardlight.sources.batches import AppendTable, UpsertTable
from wardlight.sources.feed import HAS_KEY
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, open_tables
from wardlight.streaming.runner import REPLAY_BATCHES, feed_stream, run_stream

LATE_AFTER_HOURS = 24

_ARRIVAL_COLUMNS = (
    "change_date date, facility_id string, changes bigint, redeliveries bigint, late_changes bigint, "
    "max_delay_seconds bigint"
)
_MERGE_ARRIVALS_SQL = """
    SELECT change_date, facility_id, sum(changes) AS changes, sum(redeliveries) AS redeliveries,
           sum(late_changes) AS late_changes, max(max_delay_seconds) AS max_delay_seconds
    FROM {rows}
    GROUP BY change_date, facility_id
"""


def feed_arrival_stream(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    landing: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Aggregate changes, redeliveries and delays by day and facility into ``feed_arrivals`` and return the table.

    A change is late if it was received more than 24 hours after it was made in the source system.
    """
    store = Store.open(spark, schema)
    name = "feed_arrivals"
    metrics = UpsertTable(
        store,
        name,
        _ARRIVAL_COLUMNS,
        "Feed traffic by day of change and facility.",
        _MERGE_ARRIVALS_SQL,
    )
    seen_ids = AppendTable(
        store,
        f"{name}_seen",
        "change_id bigint",
        f"The changes that {name} has counted.",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = batch_df.groupBy(*batch_df.columns).count()
        processed_ids = _prune_history_to_batch_range(
            batch_df, seen_ids.read(before=batch_id)
        ).selectExpr("change_id", "true AS seen")
        changes = checkpoint(
            lookup_join(
                delivery_counts, processed_ids, "change_id", "left", keys_from=batch_df
            )
        )
        batch_metrics = changes.selectExpr(
            "*", "bigint(seen IS NULL) AS new"
        ).selectExpr(
            "change_date",
            "facility_id",
            "new AS changes",
            "count - new AS redeliveries",
            f"IF(delay > INTERVAL {LATE_AFTER_HOURS} HOURS, new, 0) AS late_changes",
            "bigint(floor(CAST(delay AS DECIMAL(20, 6)))) AS max_delay_seconds",
        )
        new_ids = changes.filter("seen IS NULL").select("change_id")
        run_concurrently(
            spark,
            [
                partial(metrics.upsert, batch_id, batch_metrics),
                partial(seen_ids.append, batch_id, new_ids),
            ],
        )

    stream = feed_stream(
        store, open_tables(spark, source), landing, batches
    ).selectExpr(
        "change_id",
        "date(changed_at) AS change_date",
        "facility_id",
        "received_at - changed_at AS delay",
    )
    run_stream(store, name, stream, process_batch, every)
    return metrics.read()


def feed_validation_stream(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    landing: str | None = None,
    batches: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Route each change exactly once to ``feed_accepted`` or ``feed_quarantine`` and return the validation results.

    A change fails validation if its encounter id is blank or a non-null foreign key has no match in its dimension.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    accepted = AppendTable(
        store, "feed_accepted", ENCOUNTER_FEED.ddl, "Changes whose keys are all valid."
    )
    quarantine = AppendTable(
        store,
        "feed_quarantine",
        f"{ENCOUNTER_FEED.ddl}, failed_columns string",
        "Changes with an invalid key.",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ids_per_table = [
            table.read(before=batch_id).select("change_id")
            for table in (accepted, quarantine)
        ]
        processed_ids = _prune_history_to_batch_range(
            batch_df, DataFrame.union(*ids_per_table)
        )
        new_changes = lookup_join(
            batch_df.distinct(),
            processed_ids,
            "change_id",
            "left_anti",
            keys_from=batch_df,
        )
        checked_df = with_unknown_keys(
            tables, new_changes, ENCOUNTER_FEED, keys_from=batch_df
        )
        failures_expr = f"concat_ws(',', IF({HAS_KEY}, NULL, 'encounter_id'), nullif(unknown_keys, '')) AS failed_columns"
        changes = checkpoint(checked_df.selectExpr(*batch_df.columns, failures_expr))
        valid_df = changes.filter("failed_columns = ''").drop("failed_columns")
        invalid_df = changes.filter("failed_columns != ''")
        run_concurrently(
            spark,
            [
                partial(accepted.append, batch_id, valid_df),
                partial(quarantine.append, batch_id, invalid_df),
            ],
        )

    run_stream(
        store,
        "feed_validation",
        feed_stream(store, tables, landing, batches),
        process_batch,
        every,
    )
    accepted_df = accepted.read().selectExpr(
        "change_id", "encounter_id", "true AS accepted", "'' AS failed_columns"
    )
    return accepted_df.union(
        quarantine.read().selectExpr(
            "change_id", "encounter_id", "false", "failed_columns"
        )
    )


def _prune_history_to_batch_range(
    batch_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Filter ``history_df`` to the batch's change id range, unless it is already small.

    Ids increase over time, so Parquet min/max statistics let the scan skip all but the recent files.
    """
    if is_small(history_df):
        return history_df
    min_id, max_id = batch_df.selectExpr("min(change_id)", "max(change_id)").first()
    return history_df.filter(F.col("change_id").between(min_id, max_id))
