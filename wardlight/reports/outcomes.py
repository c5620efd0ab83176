"""Readmission, mortality and complication rates by location, category and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numbers import rounded_ratio
from wardlight.operators.groups import with_group_aggregate
from wardlight.plans.measures import PartialTotals, mean_over_all_rows
from wardlight.plans.metric_view import Report
from wardlight.reports.definitions import (
    COMPLICATION_RATE,
    MORTALITY_RATE,
    OUTCOMES,
    READMISSION_RATE,
)
from wardlight.sources.tables import Source, Tables, open_tables


def outcome_metrics(
    spark: SparkSession,
    source: Source,
    *,
    by: Sequence[str] = (),
    filters: Sequence[str] = (),
) -> DataFrame:
    """Return the three outcome rates and mean length of stay at the given grain, applying named filters."""
    measures = {
        "encounters": "encounters",
        "readmission_rate": READMISSION_RATE.rounded(1),
        "complication_rate": COMPLICATION_RATE.rounded(1),
        "mortality_rate": MORTALITY_RATE.rounded(1),
        "avg_los": "avg_los",
    }
    return OUTCOMES.query(open_tables(spark, source), by, measures, filters)


def outcome_metrics_inpatient(spark: SparkSession, source: Source) -> DataFrame:
    """Return outcome measures for inpatient encounters by facility name."""
    return outcome_metrics(
        spark, source, by=["facility_name"], filters=["inpatient_only"]
    )


def outcomes_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume and outcome rates by region, highest volume first, as a post-load sanity check.

    The denominators include encounters with null flags, so a load that loses flags shows up as lower rates.
    """
    measures = {
        "encounters": "encounters",
        "readmit_pct": mean_over_all_rows("readmitted_30d").percent().rounded(1),
        "mortality_pct": mean_over_all_rows("mortality_flag").percent().rounded(2),
        "complication_pct": mean_over_all_rows("complication_flag")
        .percent()
        .rounded(1),
    }
    return OUTCOMES.query(open_tables(spark, source), ["region"], measures).orderBy(
        F.desc("encounters"), "region"
    )


def outcomes_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return map data: volume and readmission rate by facility state."""
    return OUTCOMES.report(open_tables(spark, source), BY_STATE)


def mortality_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume and mortality rate by clinical category."""
    measures = {
        "encounters": "encounters",
        "mortality_rate_pct": MORTALITY_RATE.rounded(1),
    }
    return OUTCOMES.query(open_tables(spark, source), ["clinical_category"], measures)


def category_region_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Return heatmap data: complication rate and volume by clinical category and region."""
    return OUTCOMES.report(open_tables(spark, source), HEATMAP)


def outcome_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly volume, its month-over-month change and three-month rolling mean, and readmission rate.

    Months without encounters have no row, so the lag and rolling mean skip them. The window functions run
    over one row per calendar month.
    """
    return OUTCOMES.report(open_tables(spark, source), TREND)


def facility_vs_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return each facility's readmission rate and its percentage-point difference from the regional average.

    The benchmark is deliberately an unweighted mean of rates: facilities count equally regardless of volume.
    """
    return OUTCOMES.report(open_tables(spark, source), VERSUS_REGION)


def _with_trend_metrics(months: PartialTotals, tables: Tables) -> DataFrame:
    rolling_window = "OVER (ORDER BY month ROWS 2 PRECEDING)"
    monthly_df = months.by("month").filter("month IS NOT NULL")
    return monthly_df.selectExpr(
        "month",
        "encounters",
        "encounters - lag(encounters) OVER (ORDER BY month) AS mom_change",
        f"{rounded_ratio(f'sum(encounters) {rolling_window}', f'count(*) {rolling_window}', 0)} AS rolling_3mo",
        "readmit_rate_pct",
    )


def _with_gap_to_region(totals: PartialTotals, tables: Tables) -> DataFrame:
    rates_df = totals.by("region", "facility_name")
    benchmark_df = with_group_aggregate(
        rates_df,
        ["region"],
        "avg(rate)",
        "peer_rate",
        bounded_by=tables["dim_facility"],
    )
    # Round to ten decimals first so floating-point error cannot round an exact midpoint the wrong way.
    gap_expr = "round(round(rate - peer_rate, 10), 1) AS vs_region_avg_pts"
    return benchmark_df.selectExpr("region", "facility_name", "rate_pct", gap_expr)


BY_STATE = Report(
    ["state"], {"enc": "encounters", "readmit_rate_pct": READMISSION_RATE.rounded(1)}
)
HEATMAP = Report(
    ["clinical_category", "region"],
    {"comp_rate_pct": COMPLICATION_RATE.rounded(1), "enc": "encounters"},
)
TREND = Report(
    ["month"],
    {"encounters": "encounters", "readmit_rate_pct": READMISSION_RATE.rounded(1)},
    _with_trend_metrics,
)
VERSUS_REGION = Report(
    ["region", "facility_name"],
    {"rate": READMISSION_RATE, "rate_pct": READMISSION_RATE.rounded(1)},
    _with_gap_to_region,
)
