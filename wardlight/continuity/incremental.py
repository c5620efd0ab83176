"""Incremental refresh of stored continuity counts for late-arriving and corrected encounters."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.continuity.definitions import PATIENT_VISITS, PCP_CONTINUITY
from wardlight.functions.quoting import literal
from wardlight.operators.groups import latest_per_key
from wardlight.operators.joins import is_small, lookup_join, lookup_join_null_safe
from wardlight.plans.measures import PartialTotals, total
from wardlight.schema import FACT_ENCOUNTERS, Field, Table
from wardlight.session import materialize
from wardlight.sources.batches import AppendTable, UpsertTable
from wardlight.sources.feed import LATEST_VERSION_SQL, get_changes_with_key
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, Tables, open_tables

# Encounter and dimension columns that determine whether an encounter is counted, and in which group.
_VISIT_COLUMNS = (
    "patient_id",
    "provider_id",
    "facility_id",
    "visit_type_id",
    "admit_date",
)
_DIMENSION_COLUMNS = {
    "dim_patient": "patient_id, assigned_pcp_id",
    "dim_provider": "provider_id",
    "dim_facility": "facility_id, region",
    "dim_visit_type": "visit_type_id, is_standard",
}
CHANGE_COLUMNS = ("encounter_id", "change_id", *_VISIT_COLUMNS)

COUNT_FIELDS = (
    Field("month", "date", "First day of the month of admission."),
    Field(
        "standard_visits",
        "bigint",
        "Standard visits with a known patient, facility and provider.",
    ),
    Field("matched_visits", "bigint", "Those that the patient's PCP attended."),
    Field("continuity_ratio", "double", "Matched divided by standard visits."),
)

# Weighted variant of the governed metric, where each row counts as ``weight`` encounters.
_WEIGHTED_CONTINUITY = replace(
    PCP_CONTINUITY,
    source=replace(PATIENT_VISITS, columns=(*PATIENT_VISITS.columns, "weight")),
    measures={
        "standard_visits": total("weight"),
        "matched_visits": total("IF(is_pcp_match, weight, 0)"),
    },
).with_dimensions(month=PCP_CONTINUITY.dimensions["encounter_month"])


def compute_input_fingerprint(tables: Tables, encounters_df: DataFrame | None) -> str:
    """Compute a fingerprint of the dimension and encounter columns that the stored counts depend on."""
    hash_dfs = (
        tables[name].selectExpr(f"xxhash64('{name}', {cols})")
        for name, cols in _DIMENSION_COLUMNS.items()
    )
    (dim_hash,) = (
        reduce(DataFrame.union, hash_dfs)
        .toDF("hash")
        .selectExpr("sum(CAST(hash AS decimal(20)))")
        .first()
    )
    if encounters_df is None:
        return f"{dim_hash}:0"
    # xxhash64 skips nulls, so null flags are needed to detect a value moving to an adjacent column.
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in ("encounter_id", *_VISIT_COLUMNS)
    )
    (encounter_hash,) = encounters_df.selectExpr(
        f"sum(CAST(xxhash64({hash_args}) AS decimal(20)))"
    ).first()
    return f"{dim_hash}:{encounter_hash}"


def matches_input_fingerprint(counts_df: DataFrame | None, fingerprint: str) -> bool:
    """Return whether the stored counts match ``fingerprint`` and can therefore be updated without a rebuild."""
    return (
        counts_df is not None
        and not counts_df.filter(f"basis = {literal(fingerprint)}").isEmpty()
    )


class MonthlyContinuity:
    """Incrementally maintain the table ``name`` of governed continuity by ``location_col`` and month.

    Changes are applied in batches numbered from 1. Each batch first writes a journal, in which the new version of
    an encounter has weight 1 and the superseded version has weight -1. It then upserts the new versions into a
    compacted table and adds the journal's deltas to the previous counts. Each write depends only on earlier
    writes, so a batch can be replayed, and its journal entries are not read again once it completes.

    Counts are initialized from the encounters in ``baseline``, if given. They are stored with a fingerprint of the
    baseline and the dimensions. If either changes, the next batch recomputes all counts.
    """

    def __init__(
        self,
        store: Store,
        tables: Tables,
        name: str,
        location_col: str,
        baseline: DataFrame | None = None,
    ):
        self.store = store
        self.tables = tables
        self.name = name
        self.baseline = baseline
        self.grain = [location_col, "month"]
        self.basis = compute_input_fingerprint(tables, baseline)
        location_field = Field(location_col, "string", "Where the visits took place.")
        self.table = Table(
            name,
            f"PCP continuity by {location_col} and month.",
            (location_field, *COUNT_FIELDS),
        )
        visit_ddl = ", ".join(
            f"{f.name} {f.type}"
            for f in FACT_ENCOUNTERS.fields
            if f.name in _VISIT_COLUMNS
        )
        ddl = f"encounter_id string, change_id bigint, {visit_ddl}"
        self.newest = UpsertTable(
            store,
            f"{name}_versions",
            ddl,
            f"The versions in {name}.",
            LATEST_VERSION_SQL,
        )
        self.journal = AppendTable(
            store,
            f"{name}_journal",
            f"{ddl}, weight bigint",
            f"Visits added to and withdrawn from {name}.",
        )
        # Journal entries from an earlier run may retract rows that are no longer in the baseline.
        self._journal_may_be_stale = baseline is not None and bool(self.journal.batches)

    @property
    def last_step(self) -> int:
        return max(self.journal.batches, default=0)

    def initial(self) -> DataFrame:
        """Return the baseline counts for the current dimensions, persisted as ``<name>_initial``."""
        table = replace(
            self.table,
            name=f"{self.name}_initial",
            comment=f"{self.name} without any change.",
        )
        if matches_input_fingerprint(self.store.latest(table.name), self.basis):
            return self.store.reopen(table)
        return self._store(
            table, self._visits(self.baseline.selectExpr("*", "1 AS weight"))
        )

    def apply(self, batch_id: int, changes_df: DataFrame) -> DataFrame:
        """Apply feed changes as batch ``batch_id`` and return the updated counts."""
        if batch_id > self.last_step:
            self.journal.append(
                batch_id, self._entries(self._news(get_changes_with_key(changes_df)))
            )
        return self.settle()

    def refresh(self, feed_df: DataFrame) -> DataFrame:
        """Apply any unprocessed changes in the feed as the next batch and return the updated counts.

        No table is written if there are no new changes and the baseline and dimensions are unchanged.
        """
        if self.last_step:
            self.settle()
        updates_df = materialize(self._news(get_changes_with_key(feed_df)))
        if not updates_df.isEmpty() or not matches_input_fingerprint(
            self.store.latest(self.name), self.basis
        ):
            self.journal.append(self.last_step + 1, self._entries(updates_df))
        return self.settle()

    def settle(self) -> DataFrame:
        """Complete the latest batch if it is unfinished and return the resulting counts."""
        batch_id = self.last_step
        if batch_id in self.store.versions(self.name):
            return self.store.reopen(self.table)
        entries_df = self.journal.read(start=batch_id)
        if batch_id:
            self.newest.upsert(batch_id, entries_df.filter("weight > 0").drop("weight"))

        previous_df = self.store.latest(self.name, before=batch_id)
        if not matches_input_fingerprint(previous_df, self.basis):
            previous_df = None if self.baseline is None else self.initial()
            if len(self.journal.batches) > 1 or self._journal_may_be_stale:
                entries_df = self._with_withdrawals(
                    self.newest.read().selectExpr("*", "1L AS weight"),
                    self.newest.read(),
                )
        totals = self._visits(entries_df)
        if previous_df is not None:
            previous_totals = PartialTotals.of(
                previous_df, self.grain, {name: total(name) for name in totals.measures}
            )
            totals = totals.with_rows(
                previous_totals.rows.union(
                    totals.rows.selectExpr(*previous_totals.rows.columns)
                )
            )
        return self._store(self.table, totals, batch_id)

    def _news(self, changes_df: DataFrame) -> DataFrame:
        """Return the ``new`` version of each new or updated encounter, with its ``old`` feed version if any."""
        existing_df = self.newest.unmerged()
        if is_small(changes_df):
            existing_df = existing_df.join(
                F.broadcast(changes_df.select("encounter_id")),
                "encounter_id",
                "left_semi",
            )
        version_expr = f"struct(change_id, {', '.join(_VISIT_COLUMNS)})"
        new_df, old_df = (
            latest_per_key(
                df.select(*CHANGE_COLUMNS), "encounter_id", "change_id"
            ).selectExpr("encounter_id", f"{version_expr} AS {alias}")
            for alias, df in (("new", changes_df), ("old", existing_df))
        )
        return new_df.join(old_df, "encounter_id", "left").filter(
            "(new.change_id <= old.change_id) IS NOT TRUE"
        )

    def _entries(self, updates_df: DataFrame) -> DataFrame:
        versions_df = updates_df.selectExpr(
            "encounter_id", "stack(2, new, 1L, old, -1L) AS (version, weight)"
        )
        entries_df = versions_df.filter("version IS NOT NULL").selectExpr(
            "encounter_id", "version.*", "weight"
        )
        return self._with_withdrawals(entries_df, updates_df.filter("old IS NULL"))

    def _with_withdrawals(
        self, entries_df: DataFrame, first_seen_df: DataFrame
    ) -> DataFrame:
        """Add a retraction (weight -1) for each baseline row whose encounter is in ``first_seen_df``."""
        if self.baseline is None:
            return entries_df
        retractions_df = self.baseline.selectExpr(
            "encounter_id", "NULL AS change_id", *_VISIT_COLUMNS, "-1L AS weight"
        )
        return entries_df.union(
            lookup_join(
                retractions_df,
                first_seen_df.select("encounter_id"),
                "encounter_id",
                "left_semi",
            )
        )

    def _visits(self, weighted_encounters_df: DataFrame) -> PartialTotals:
        tables = self.tables.replacing(fact_encounters=weighted_encounters_df)
        return _WEIGHTED_CONTINUITY.totals(
            tables, self.grain, list(_WEIGHTED_CONTINUITY.measures)
        )

    def _store(
        self, table: Table, totals: PartialTotals, version: int | None = None
    ) -> DataFrame:
        counts_df = totals.by(*self.grain).filter("standard_visits > 0")
        extra_exprs = (
            "matched_visits / standard_visits AS continuity_ratio",
            f"{literal(self.basis)} AS basis",
        )
        return self.store.publish(
            table, counts_df.selectExpr("*", *extra_exprs), version=version
        )


def continuity_incremental_refresh(
    spark: SparkSession, source: Source, *, schema: str | None = None
) -> DataFrame:
    """Apply the feed to the stored counts by facility and month. The result matches a full rebuild.

    The first run stores the fact table's counts, which are reported as ``previous_visits``. Later runs join and
    aggregate only the changed encounters, unless the fact table or the dimensions have also changed.
    Previously applied changes have no effect.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    continuity = MonthlyContinuity(
        store,
        tables,
        "continuity_by_facility_month",
        "facility_id",
        baseline=tables.fact,
    )
    initial_df = continuity.initial().selectExpr(
        *continuity.grain, "standard_visits AS previous_visits"
    )
    refreshed_df = continuity.refresh(tables["encounter_feed"])
    return lookup_join_null_safe(
        refreshed_df, initial_df, continuity.grain, "left"
    ).fillna({"previous_visits": 0})
