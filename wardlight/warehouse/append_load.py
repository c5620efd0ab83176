"""Append-only load of the feed into a persisted copy of the fact table, with one batch per arrival date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal
from wardlight.operators.filters import FilterSelection
from wardlight.operators.joins import lookup_join
from wardlight.schema import ENCOUNTER_FEED, FACT_ENCOUNTERS
from wardlight.session import checkpoint, materialize, run_concurrently
from wardlight.sources.batches import AppendTable, PartitionedTable
from wardlight.sources.feed import (
    HAS_KEY,
    get_changes_with_key,
    get_changes_without_key,
    get_unprocessed_changes,
)
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, open_tables

TABLE = "encounters_appended"
_GROWTH_METRICS = ("appended_rows", "rejected_rows", "existing_id_rows")
_LEDGER_COLUMNS = f"load_date date, {' bigint, '.join(_GROWTH_METRICS)} bigint, appended_folder string, rejected_folder string"


def encounter_append_load(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    through: str | date | None = None,
    days_per_commit: int = 50,
) -> DataFrame:
    """Append the feed rows that are not yet loaded, and return table growth metrics for every load date.

    Existing rows are never replaced; ``existing_id_rows`` counts rows whose id was in the table before that day.
    Computing it scans the table's ids, so a backlog is loaded ``days_per_commit`` days at a time, in date order
    and up to the date ``through``. Late-arriving rows for an already loaded day are appended too, and the metrics
    then match those of a single run over the whole feed.
    """
    tables = open_tables(spark, source)
    feed = tables.verified(ENCOUNTER_FEED).selectExpr(
        "*", "date(received_at) AS load_date"
    )
    loader = DailyLoad(Store.open(spark, schema), tables.verified(FACT_ENCOUNTERS))

    pending = loader.not_loaded(
        FilterSelection(end=through, date_field="load_date").apply(feed)
    )
    for days in batched(
        sorted(day for (day,) in pending.select("load_date").distinct().collect()),
        days_per_commit,
    ):
        loader.append(pending, days)
    loader.copy_fact()
    return loader.growth()


class DailyLoad:
    """The table ``encounters_appended``, with a partition per day and commit, its quarantine and its ledger.

    The ledger is the point of no return. Rows are first written where no reader looks, then the ledger records
    their days and folders, and only recorded folders become partitions. A stop before the entry leaves no trace
    in the tables; after it, the next run attaches what is missing.
    """

    def __init__(self, store: Store, fact: DataFrame):
        self.store, self.fact = store, fact
        self.table = PartitionedTable(
            store,
            TABLE,
            FACT_ENCOUNTERS.ddl,
            "The fact table and every change since.",
            "load_batch string",
        )
        # A second table over the same files exposes change_id, which the main table omits.
        self.change_ids = PartitionedTable(
            store,
            f"{TABLE}_changes",
            "change_id bigint",
            f"The changes appended to {TABLE}.",
            "load_batch string",
        )
        self.quarantine = PartitionedTable(
            store,
            f"{TABLE}_quarantine",
            ENCOUNTER_FEED.ddl,
            "Changes without an encounter id.",
        )
        self.ledger = AppendTable(
            store,
            f"{TABLE}_ledger",
            _LEDGER_COLUMNS,
            f"What each commit added to {TABLE}.",
        )
        self._attach_recorded()

    def copy_fact(self) -> None:
        """Initialize the table with a copy of the fact table, if not already done."""
        self.table.attach(
            {
                "initial": self.store.versions(TABLE).get(0)
                or self.store.write(TABLE, 0, self.fact)
            }
        )

    def not_loaded(self, feed: DataFrame) -> DataFrame:
        """Return the rows of ``feed`` that have not yet been appended or quarantined."""
        if not self.ledger.batches:
            return feed
        ids_per_table = (
            self.store.table(table.name).select("change_id")
            for table in (self.change_ids, self.quarantine)
        )
        return materialize(
            get_unprocessed_changes(feed, DataFrame.union(*ids_per_table))
        )

    def append(self, changes: DataFrame, days: Sequence[date]) -> None:
        """Atomically load the changes received from the earliest through the latest of ``days``."""
        # Unlike a filter on load_date, these predicates are pushed down to the scan.
        pending = changes.filter(
            f"received_at >= TIMESTAMP_NTZ '{min(days)}' AND received_at < date_add(DATE '{max(days)}', 1)"
        )
        # Rebalance to avoid small files and to split any day that is too large for one task.
        accepted = (
            get_changes_with_key(pending)
            .drop("changed_at", "received_at")
            .hint("rebalance", "load_date")
        )
        commit_id = self.ledger.next_batch_id
        # Before the first commit the table equals the fact table, so the first load need not wait for the copy.
        target = (
            self.store.table(TABLE)
            if commit_id
            else self.fact.selectExpr("*", "'initial' AS load_batch")
        )
        existing_ids = target.selectExpr(
            "encounter_id", "try_cast(left(load_batch, 10) AS date) AS load_date"
        )
        _, appended_folder, rejected_folder, growth_metrics = run_concurrently(
            self.store.spark,
            [
                self.copy_fact,
                partial(
                    self.store.write,
                    TABLE,
                    commit_id + 1,
                    accepted,
                    partition_by="load_date",
                ),
                partial(
                    self.store.write,
                    self.quarantine.name,
                    commit_id,
                    get_changes_without_key(pending).drop("load_date"),
                ),
                lambda: checkpoint(compute_daily_growth(existing_ids, pending)),
            ],
        )
        folder_exprs = (
            f"{literal(appended_folder)} AS appended_folder",
            f"{literal(rejected_folder)} AS rejected_folder",
        )
        self.ledger.append(commit_id, growth_metrics.selectExpr("*", *folder_exprs))
        self._attach_recorded()

    def growth(self) -> DataFrame:
        """Sum the ledger by day and add a running row count. The unpartitioned window has only one row per day."""
        initial_count = self.store.table(TABLE).filter("load_batch = 'initial'").count()
        daily_totals = (
            self.ledger.read()
            .groupBy("load_date")
            .agg(*(F.sum(name).alias(name) for name in _GROWTH_METRICS))
        )
        return daily_totals.selectExpr(
            "*",
            f"{initial_count} + sum(appended_rows) OVER (ORDER BY load_date) AS table_rows",
        )

    def _attach_recorded(self) -> None:
        """Attach any missing committed partitions. The quarantine is attached last and marks a commit as complete."""
        for commit_id in range(
            self.quarantine.last_attached() + 1, self.ledger.next_batch_id
        ):
            self.copy_fact()
            entries = self.ledger.read(start=commit_id, before=commit_id + 1).collect()
            partition_folders = {
                f"{entry.load_date}.{commit_id}": f"{entry.appended_folder}/load_date={entry.load_date}"
                for entry in sorted(entries)
                if entry.appended_rows
            }
            self.table.attach(partition_folders)
            self.change_ids.attach(partition_folders)
            self.quarantine.attach({commit_id: entries[0].rejected_folder})


def compute_daily_growth(existing_ids: DataFrame, pending: DataFrame) -> DataFrame:
    """Compute how much appending ``pending`` adds to the growth metrics of each ``load_date``.

    An id counts as existing if it has a row with an earlier load date. Initial rows in ``existing_ids`` have a null
    date, which sorts first. A late-arriving row can therefore also raise the count for a later, already loaded day.
    """
    incoming = pending.selectExpr("encounter_id", "load_date", "true AS is_new")
    matched = lookup_join(
        existing_ids,
        incoming.select("encounter_id").distinct(),
        "encounter_id",
        "left_semi",
    )
    grouped = incoming.union(
        matched.selectExpr("encounter_id", "load_date", "false")
    ).groupBy("encounter_id", "load_date")
    counts = grouped.agg(
        F.expr("count_if(is_new) AS new"), F.expr("count_if(NOT is_new) AS old")
    )
    # After aggregation each id has at most one row per day, regardless of how often it was delivered.
    prior_days_window = "OVER (PARTITION BY encounter_id ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    existing_expr = f"CASE WHEN sum(old) {prior_days_window} > 0 THEN new WHEN sum(new) {prior_days_window} > 0 THEN new + old ELSE 0 END"
    return (
        counts.selectExpr(
            "load_date", "new", f"{HAS_KEY} AS has_key", f"{existing_expr} AS existing"
        )
        .filter("load_date IS NOT NULL")
        .groupBy("load_date")
        .agg(
            F.expr("sum(IF(has_key, new, 0)) AS appended_rows"),
            F.expr("sum(IF(has_key, 0, new)) AS rejected_rows"),
            F.expr("sum(IF(has_key, existing, 0)) AS existing_id_rows"),
        )
    )
