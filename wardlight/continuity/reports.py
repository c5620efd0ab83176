"""PCP continuity reports by facility, region, month, provider and patient."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.continuity.definitions import (
    CONTINUITY_PCT,
    CONTINUITY_RATIO,
    DEFAULT_END,
    DEFAULT_START,
    PATIENT_VISITS,
    PCP_CONTINUITY,
    STANDARD_VISITS,
    VISIT_CONTINUITY,
)
from wardlight.operators.filters import FilterSelection
from wardlight.operators.ordering import with_rank_stats
from wardlight.plans.measures import count, proportion
from wardlight.sources.tables import Source, open_tables

MIN_STANDARD_VISITS = 200

GRAINS = {
    "total": (),
    "facility": ("facility_name",),
    "facility_code": ("facility_id",),
    "region": ("region",),
    "month": ("encounter_month",),
    "facility_month": ("facility_name", "encounter_month"),
}


def continuity_by_facility(spark: SparkSession, source: Source) -> DataFrame:
    """Rank facilities, grouped by name, by governed PCP continuity. This is the primary report."""
    tables = open_tables(spark, source)
    measures = {"continuity_pct": CONTINUITY_PCT, "visits": "standard_visits"}
    facilities = PCP_CONTINUITY.query(tables, ["facility_name"], measures)
    ranked = with_rank_stats(
        facilities, "continuity_pct", bounded_by=tables["dim_facility"]
    )
    return ranked.selectExpr(*facilities.columns, "rows_above + 1 AS place")


def continuity_metrics_all_grains(
    spark: SparkSession,
    source: Source,
    *,
    grains: Mapping[str, Sequence[str]] = GRAINS,
    measures: Sequence[str] = tuple(PCP_CONTINUITY.measures),
) -> DataFrame:
    """Compute the governed measures at multiple grains in one pass, deriving each ratio from its group's counts."""
    dimensions = list(
        dict.fromkeys(name for names in grains.values() for name in names)
    )
    return PCP_CONTINUITY.totals(
        open_tables(spark, source), dimensions, measures
    ).by_grain("grain", grains)


def continuity_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return standard visits and continuity by region, by descending visit count. Includes unknown providers."""
    measures = {
        "standard_visits": "standard_visits",
        "pcp_continuity_pct": CONTINUITY_PCT,
    }
    regions = VISIT_CONTINUITY.query(open_tables(spark, source), ["region"], measures)
    return regions.orderBy(F.desc("standard_visits"), "region")


def continuity_definition_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the governed rate, the naive rate over all visit types, and their difference in percentage points."""
    all_visits = replace(
        PATIENT_VISITS,
        roles=("patient", "visit_type"),
        columns=(*PATIENT_VISITS.columns, "is_standard"),
    )
    measures = {
        "standard_visits": count("is_standard"),
        "all_visits": count(),
        "governed_pct": proportion("is_pcp_match", among="is_standard").percent(),
        "all_visits_pct": CONTINUITY_RATIO.percent(),
    }
    rates = replace(PCP_CONTINUITY, source=all_visits).query(
        open_tables(spark, source), [], measures
    )
    return rates.selectExpr("*", "governed_pct - all_visits_pct AS gap_pts")


def rank_providers_by_continuity(
    spark: SparkSession,
    source: Source,
    *,
    min_visits: int = MIN_STANDARD_VISITS,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Rank attending providers with at least ``min_visits`` standard visits by continuity, in both directions.

    A provider with no assigned patients scores 0; use :func:`continuity_by_pcp_panel` for a fairer PCP comparison.
    """
    tables = open_tables(spark, source)
    measures = {
        "standard_visits": "standard_visits",
        "continuity_pct": CONTINUITY_PCT,
        "ratio": CONTINUITY_RATIO,
    }
    date_filter = FilterSelection(start=start, end=end).date_condition
    providers = VISIT_CONTINUITY.query(
        tables, ["provider_id", "provider_name"], measures, [date_filter]
    )
    eligible_providers = providers.filter(f"standard_visits >= {min_visits:d}")
    return with_rank_stats(
        eligible_providers, "ratio", bounded_by=tables["dim_provider"]
    ).selectExpr(
        "provider_id AS attending_provider_id",
        "provider_name",
        "standard_visits",
        "continuity_pct",
        "rows_above + 1 AS place_from_top",
        "rows_below + 1 AS place_from_bottom",
    )


def continuity_by_patient(spark: SparkSession, source: Source) -> DataFrame:
    """Compute continuity per patient to identify those who rarely see their PCP.

    Avoids a join by unioning PCP assignments with the visits as marker rows, excluded from visit counts, and
    aggregating twice. Map-side aggregation then handles skew from patients with many visits.
    """
    tables = open_tables(spark, source)
    visits = STANDARD_VISITS.rows(tables).selectExpr(
        "patient_id", "provider_id", "admit_date", "false AS assignment"
    )
    assignments = tables["dim_patient"].selectExpr(
        "patient_id", "assigned_pcp_id", "NULL", "true"
    )
    patient_provider_stats = (
        visits.union(assignments)
        .groupBy("patient_id", "provider_id")
        .agg(
            F.expr("max(assignment) AS assigned"),
            F.expr("count_if(NOT assignment) AS visits"),
            F.expr("max(admit_date) AS last_visit"),
        )
    )
    pcp_filter = "FILTER (WHERE assigned AND provider_id IS NOT NULL)"
    patients = patient_provider_stats.groupBy("patient_id").agg(
        F.expr("max(assigned) AS known"),
        F.expr(f"max(provider_id) {pcp_filter} AS assigned_pcp_id"),
        F.expr("sum(visits) AS standard_visits"),
        F.expr(f"coalesce(sum(visits) {pcp_filter}, 0) AS matched_visits"),
        F.expr("count_if(visits > 0 AND provider_id IS NOT NULL) AS providers_seen"),
        F.expr(f"max(last_visit) {pcp_filter} AS last_pcp_visit"),
    )
    return patients.filter("known").selectExpr(
        "patient_id",
        "assigned_pcp_id",
        "standard_visits",
        "matched_visits",
        "providers_seen",
        "try_divide(matched_visits, standard_visits) AS continuity_ratio",
        "last_pcp_visit",
    )


def continuity_by_pcp_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each PCP's share of their panel's standard visits, counting visits to any provider in the total."""
    tables = open_tables(spark, source)
    join_key = "assigned_pcp_id"
    visits = VISIT_CONTINUITY.query(tables, [join_key], list(VISIT_CONTINUITY.measures))
    panels = (
        tables["dim_patient"].groupBy(join_key).agg(F.expr("count(*) AS panel_size"))
    )
    providers = tables["dim_provider"].selectExpr(
        f"provider_id AS {join_key}", "provider_name"
    )
    return (
        panels.join(providers, join_key)
        .join(visits, join_key, "left")
        .selectExpr(
            f"{join_key} AS pcp_id",
            "provider_name",
            "panel_size",
            "coalesce(standard_visits, 0) AS standard_visits",
            "coalesce(matched_visits, 0) AS matched_visits",
            "continuity_ratio",
        )
    )
