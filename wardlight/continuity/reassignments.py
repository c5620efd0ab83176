"""PCP reassignments: patient PCP history and continuity based on the PCP assigned at the time of each visit."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.continuity.definitions import PCP_CONTINUITY, STANDARD_VISITS
from wardlight.continuity.incremental import (
    COUNT_FIELDS,
    compute_input_fingerprint,
    matches_input_fingerprint,
)
from wardlight.functions.quoting import literal
from wardlight.operators.joins import lookup_join, with_row_index
from wardlight.plans.measures import total
from wardlight.schema import PCP_REASSIGNMENTS, Field, Table
from wardlight.session import materialize, run_concurrently
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, Tables, open_tables

HISTORY = Table(
    "patient_pcp_history",
    "The unbroken periods in which each patient had the same PCP. A patient's periods cover every day once.",
    (
        Field("patient_id", "string", "Whose period it is.", parent="dim_patient"),
        Field(
            "pcp_id",
            "string",
            "The PCP in force; null if there was none.",
            parent="dim_provider",
        ),
        Field(
            "valid_from",
            "date",
            "First day of the period; null in the patient's first.",
        ),
        Field(
            "valid_to",
            "date",
            "First day of the next period; null in the patient's last.",
        ),
    ),
)
QUARANTINE = replace(
    PCP_REASSIGNMENTS,
    name="patient_pcp_history_quarantine",
    comment="Reassignments without a date or a known patient.",
)
COUNTS = Table(
    "continuity_after_reassignment",
    "PCP continuity by facility and month, with each visit judged by the PCP in force on its day.",
    (
        Field(
            "facility_id",
            "string",
            "Where the visits took place.",
            parent="dim_facility",
        ),
        *COUNT_FIELDS,
        Field(
            "previous_matched",
            "bigint",
            "Visits that the PCP named in dim_patient attended.",
        ),
    ),
)
APPLIED_REASSIGNMENTS = Table(
    f"{COUNTS.name}_applied",
    f"The reassignments behind the same version of {COUNTS.name}.",
    (),
)

_DECISION_COLUMNS = ("patient_id", "effective_date", "reassignment_id", "new_pcp_id")
_GRAIN = ["facility_id", "month"]
_MONTHLY_CONTINUITY = PCP_CONTINUITY.with_dimensions(
    month=PCP_CONTINUITY.dimensions["encounter_month"]
)


def patient_pcp_history(
    spark: SparkSession, source: Source, *, schema: str | None = None
) -> DataFrame:
    """Rebuild the ``patient_pcp_history`` table from all reassignments and return it.

    Each patient's initial PCP comes from ``dim_patient``. Reassignments are deduplicated to the latest per patient
    and effective date. Records with a null date or an unknown patient are quarantined, without duplicates.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    patients = tables["dim_patient"]
    reassignments = tables.verified(PCP_REASSIGNMENTS)
    joined = lookup_join(
        reassignments,
        patients.selectExpr("patient_id", "true AS known"),
        "patient_id",
        "left",
    )
    rejected = (
        joined.filter("effective_date IS NULL OR known IS NULL")
        .select(reassignments.columns)
        .distinct()
    )
    history = build_pcp_periods(patients, deduplicate_reassignments(reassignments))
    writes = [
        partial(store.publish, HISTORY, history),
        partial(store.publish, QUARANTINE, rejected),
    ]
    return run_concurrently(spark, writes)[0]


def continuity_after_reassignment(
    spark: SparkSession, source: Source, *, schema: str | None = None
) -> DataFrame:
    """Incrementally apply reassignments to the stored counts by facility and month, matching a full rebuild.

    Baseline counts are computed from the assignments in ``dim_patient`` on the first run and whenever the fact or
    dimension tables change. After that, only visits whose PCP match status has changed are recounted. The job is
    idempotent: previously applied reassignments have no effect and trigger no writes.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    reassignments = tables.verified(PCP_REASSIGNMENTS).select(*_DECISION_COLUMNS)
    fingerprint = compute_input_fingerprint(tables, tables.fact)

    def commit(applied_reassignments: DataFrame, counts: DataFrame) -> DataFrame:
        """Publish the reassignments, then the counts, under one version so a failure between writes is safe."""
        version = max(store.versions(APPLIED_REASSIGNMENTS.name), default=-1) + 1
        store.publish(APPLIED_REASSIGNMENTS, applied_reassignments, version=version)
        metrics = counts.withColumn(
            "continuity_ratio", F.expr("matched_visits / standard_visits")
        )
        return store.publish(
            COUNTS,
            metrics.selectExpr(*COUNTS.columns, f"{literal(fingerprint)} AS basis"),
            version=version,
        )

    if not matches_input_fingerprint(store.latest(COUNTS.name), fingerprint):
        measures = {
            "standard_visits": "standard_visits",
            "matched_visits": "matched_visits",
        }
        commit(
            reassignments.limit(0),
            _MONTHLY_CONTINUITY.query(
                tables, _GRAIN, {**measures, "previous_matched": "matched_visits"}
            ),
        )
    counts = store.reopen(COUNTS)
    applied = store.latest(
        APPLIED_REASSIGNMENTS.name, before=max(store.versions(COUNTS.name)) + 1
    )

    merged = materialize(deduplicate_reassignments(applied.union(reassignments)))
    unapplied = merged.join(
        applied, ["patient_id", "effective_date", "reassignment_id"], "left_anti"
    )
    changed_patient_ids = materialize(unapplied.select("patient_id").distinct())
    if changed_patient_ids.isEmpty():
        return counts
    patients, previous, current = (
        lookup_join(df, changed_patient_ids, "patient_id", "left_semi")
        for df in (tables["dim_patient"], applied, merged)
    )
    deltas = _compute_match_deltas(
        tables,
        build_pcp_periods(patients, previous),
        build_pcp_periods(patients, current),
    )
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("standard_visits", "matched_visits", "previous_matched")
    )
    return commit(
        merged,
        counts.unionByName(deltas, allowMissingColumns=True)
        .groupBy(*_GRAIN)
        .agg(*sum_exprs),
    )


def deduplicate_reassignments(reassignments: DataFrame) -> DataFrame:
    """Keep the latest reassignment per patient and effective date, dropping rows where either key is null."""
    grouped = reassignments.dropna(subset=["patient_id", "effective_date"]).groupBy(
        "patient_id", "effective_date"
    )
    return grouped.agg(
        F.expr("max(reassignment_id) AS reassignment_id"),
        F.expr("max_by(new_pcp_id, reassignment_id) AS new_pcp_id"),
    )


def build_pcp_periods(patients: DataFrame, reassignments: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows (``patient_id, pcp_id, valid_from, valid_to``) for all ``patients`` in one shuffle.

    A patient's initial assignment has a null date, so it sorts first. Reassignments with no initial assignment
    belong to unknown patients and are dropped.
    """
    initial_assignments = patients.selectExpr(
        "patient_id", "assigned_pcp_id AS pcp_id", "date(NULL) AS valid_from"
    )
    assignments = initial_assignments.union(
        reassignments.select("patient_id", "new_pcp_id", "effective_date")
    )
    window = "OVER (PARTITION BY patient_id ORDER BY valid_from)"
    is_known = f"first(valid_from) {window} IS NULL"
    is_change = f"NOT pcp_id <=> lag(pcp_id) {window}"
    flagged = assignments.selectExpr(
        "*", f"{is_known} AND (valid_from IS NULL OR {is_change}) AS starts_period"
    )
    return flagged.filter("starts_period").selectExpr(
        *assignments.columns, f"lead(valid_from) {window} AS valid_to"
    )


def _compute_match_deltas(
    tables: Tables, old_periods: DataFrame, new_periods: DataFrame
) -> DataFrame:
    """Compute the change in ``matched_visits`` by facility and month from ``old_periods`` to ``new_periods``.

    A visit matches if it falls in a period when its provider was the patient's PCP. This turns the as-of join
    into an equi-join on patient and provider, so each visit is checked against only that pair's few periods.
    """
    signed_periods = (
        new_periods.selectExpr("*", "1 AS sign")
        .union(old_periods.selectExpr("*", "-1"))
        .filter("pcp_id IS NOT NULL")
    )
    changed_periods = (
        signed_periods.groupBy(*HISTORY.columns)
        .agg(F.expr("sum(sign) AS sign"))
        .filter("sign != 0")
    )
    by_patient_provider = changed_periods.groupBy(
        "patient_id", F.expr("pcp_id AS provider_id")
    )
    periods = materialize(
        by_patient_provider.agg(
            F.expr("collect_list(struct(valid_from, valid_to, sign)) AS periods")
        )
    )

    # A visit with a null date belongs to the first period.
    has_started = "period.valid_from IS NULL OR period.valid_from <= admit_date"
    has_ended = "period.valid_to <= admit_date"
    sign_expr = f"IF(({has_started}) AND ({has_ended}) IS NOT TRUE, period.sign, 0)"
    delta_expr = f"aggregate(periods, 0L, (gain, period) -> gain + {sign_expr}) AS gain"
    visits = lookup_join(
        with_row_index(tables.fact),
        periods,
        ["patient_id", "provider_id"],
        keys_from=tables.fact,
    )
    affected_visits = materialize(
        visits.selectExpr(*STANDARD_VISITS.columns, "visit_type_id", delta_expr).filter(
            "gain != 0"
        )
    )
    view = replace(
        _MONTHLY_CONTINUITY,
        source=replace(STANDARD_VISITS, columns=(*STANDARD_VISITS.columns, "gain")),
    )
    return view.query(
        tables.replacing(fact_encounters=affected_visits),
        _GRAIN,
        {"matched_visits": total("gain")},
    )
