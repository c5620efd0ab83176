"""Drill-down and drill-through reports: network, region, facility, provider and individual encounters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.plans.datasets import Dataset
from wardlight.reports.definitions import DASHBOARD, ENCOUNTERS_BASE, SCORECARD_MEASURES
from wardlight.sources.tables import Source, Tables, open_tables

DRILL_LEVELS = ("region", "facility_name", "provider_name")

ENCOUNTER_DETAILS = (
    "encounter_id",
    "admit_date",
    "encounter_type",
    "length_of_stay_days",
    "total_charges",
    "readmitted_30d",
)

# Display name column for each dimension role.
ROLE_LABELS = {
    "provider": "provider_name",
    "facility": "facility_name",
    "diagnosis": "icd10_description",
    "procedure": "procedure_description",
    "visit_type": "visit_type_name",
    "provider_facility": "provider_facility_name",
    "pcp": "pcp_name",
    "home_facility": "home_facility_name",
}


def drill_down_levels(
    spark: SparkSession, source: Source, *, levels: Sequence[str] = DRILL_LEVELS
) -> DataFrame:
    """Roll up volume and outcomes at every level of the drill hierarchy.

    Depth 0 is the network total. Columns below a row's depth are null; use ``depth`` to distinguish these
    rollup nulls from missing names.
    """
    totals = DASHBOARD.totals(open_tables(spark, source), levels, SCORECARD_MEASURES)
    return totals.by_grain(
        "depth", {depth: levels[:depth] for depth in range(len(levels) + 1)}
    )


def drill_through_encounters(
    spark: SparkSession, source: Source, *, path: Sequence[str | None] = ()
) -> DataFrame:
    """Return all encounters for one leaf of the drill hierarchy.

    ``path`` holds the region, facility name and provider name selected so far. Each remaining level
    defaults to the child with the most encounters.
    """
    tables = open_tables(spark, source)
    encounters_df = ENCOUNTERS_BASE.rows(tables)
    for level, value in zip(
        DRILL_LEVELS, _complete_drill_path(tables, path), strict=True
    ):
        encounters_df = encounters_df.filter(F.col(level).eqNullSafe(value))
    return encounters_df.selectExpr(*DRILL_LEVELS, *ENCOUNTER_DETAILS)


def encounters_all_roles(
    spark: SparkSession, source: Source, *, roles: Sequence[str] = tuple(ROLE_LABELS)
) -> DataFrame:
    """Return encounters with display names in place of foreign keys, dropping rows with an unmatched role."""
    label_cols = [ROLE_LABELS[role] for role in roles if role in ROLE_LABELS]
    dataset = Dataset(
        "encounters_named",
        "Encounters with names for ids.",
        roles,
        ["encounter_id", *label_cols],
    )
    return dataset.rows(open_tables(spark, source))


def _complete_drill_path(
    tables: Tables, path: Sequence[str | None]
) -> list[str | None]:
    """Extend ``path`` with the highest-volume child at each level. Break ties by name ascending, nulls last."""
    resolved_path = list(path)
    if len(resolved_path) >= len(DRILL_LEVELS):
        return resolved_path
    leaf_totals = DASHBOARD.totals(tables, DRILL_LEVELS, ["encounters"]).stored(
        DRILL_LEVELS
    )
    for depth, level in enumerate(DRILL_LEVELS):
        if depth == len(resolved_path):
            top_row = (
                leaf_totals.by(level)
                .orderBy(F.desc("encounters"), F.asc_nulls_last(level))
                .first()
            )
            resolved_path.append(top_row[level] if top_row else None)
        leaf_totals = leaf_totals.with_rows(
            leaf_totals.rows.filter(F.col(level).eqNullSafe(resolved_path[depth]))
        )
    return resolved_path
