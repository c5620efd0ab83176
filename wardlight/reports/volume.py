"""Encounter and patient counts by period, location, payer and encounter type."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literal, literals
from wardlight.operators.filters import FilterSelection, as_date
from wardlight.plans.measures import Measure, PartialTotals, total
from wardlight.plans.metric_view import Report
from wardlight.plans.roles import join_roles
from wardlight.reports.definitions import OUTCOMES
from wardlight.schema import ENCOUNTER_TYPES
from wardlight.sources.tables import Source, open_tables

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
SKETCH_BITS = 14

TYPE_PIVOT = Report(
    ["clinical_category"],
    {
        **{
            name.lower(): total(f"IF(encounter_type = {literal(name)}, 1, NULL)")
            for name in ENCOUNTER_TYPES
        },
        "other_types": total(
            f"IF(encounter_type IN ({literals(ENCOUNTER_TYPES)}), NULL, 1)"
        ),
    },
)


def yearly_volume_by_region(
    spark: SparkSession, source: Source, *, year: int = 2024
) -> DataFrame:
    """Count encounters admitted in the given calendar year by region."""
    period = FilterSelection(start=date(year, 1, 1), end=date(year, 12, 31))
    return OUTCOMES.query(
        open_tables(spark, source), ["region"], ["encounters"], [period.date_condition]
    )


def recent_monthly_volume(
    spark: SparkSession,
    source: Source,
    *,
    months: int = 24,
    as_of: str | date | None = None,
) -> DataFrame:
    """Count encounters per month for the last ``months`` calendar months, through the month of ``as_of``.

    ``as_of`` defaults to the latest admission date rather than today, so the report stays useful on older data.
    """
    tables = open_tables(spark, source)
    if as_of is not None:
        end_date_expr = f"last_day(DATE '{as_date(as_of)}')"
        date_filter = f"admit_date > last_day(add_months({end_date_expr}, {-months})) AND admit_date <= {end_date_expr}"
        return OUTCOMES.query(tables, ["month"], ["encounters"], [date_filter])
    monthly_df = OUTCOMES.query(tables, ["month"], ["encounters"], ["dated"])
    with_latest_month_df = monthly_df.selectExpr("*", "max(month) OVER () AS latest")
    return with_latest_month_df.filter(f"month > add_months(latest, {-months})").drop(
        "latest"
    )


def payer_mix_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count encounters by region and payer type, without normalizing payer values."""
    return OUTCOMES.query(
        open_tables(spark, source), ["region", "payer_type"], {"enc": "encounters"}
    )


def category_type_pivot(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot encounter counts with clinical categories as rows and encounter types as columns.

    Empty cells are null. Null and unrecognized types count as ``other_types``, so each row sums to the
    category total.
    """
    return OUTCOMES.report(open_tables(spark, source), TYPE_PIVOT)


def distinct_patients_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct patient counts overall, by region, and by region and month.

    Coarser grains merge the HyperLogLog sketches of the finest grain, so a patient seen in several months
    is counted once and patient ids are never shuffled.
    """
    tables = open_tables(spark, source)
    # HLL sketches ignore empty strings, so hash the id to make sure an empty id is counted.
    patient_hash = "IF(patient_id IS NULL, NULL, xxhash64(patient_id))"
    sketches_df = (
        join_roles(tables, tables.fact, ["facility"])
        .groupBy("region", F.expr("trunc(admit_date, 'month') AS month"))
        .agg(
            F.expr("count(*) AS encounters"),
            F.expr(f"hll_sketch_agg({patient_hash}, {SKETCH_BITS}) AS patients"),
        )
    )
    measures = {
        "encounters": Measure("encounters", if_empty=0),
        "sketch": Measure("patients", combine="hll_union_agg"),
    }
    grains = {"total": [], "region": ["region"], "region_month": ["region", "month"]}
    merged_df = PartialTotals.of(sketches_df, ["region", "month"], measures).by_grain(
        "grain", grains
    )
    # An unmerged sketch's estimate depends on insertion order. Union it with itself to make it deterministic.
    estimate_expr = (
        "coalesce(hll_sketch_estimate(hll_union(sketch, sketch)), 0) AS patients"
    )
    return merged_df.selectExpr("* EXCEPT (sketch)", estimate_expr)
