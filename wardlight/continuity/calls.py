"""Single-pass batch evaluation of calls to the governed scalar functions.

A call is a row ``(p_start, p_end, p_facility)``: an inclusive admission date range given as strings,
and a facility ID (null for the whole network).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.continuity.definitions import (
    DEFAULT_END,
    DEFAULT_START,
    STANDARD_VISITS,
    VISIT_CONTINUITY,
)
from wardlight.continuity.sql_assets import create_count_function, create_ratio_function
from wardlight.plans.metric_view import MetricView
from wardlight.sources.tables import Source, Tables, open_tables

ARGUMENTS = ("p_start", "p_end", "p_facility")
REPORT_YEAR = 2025


def continuity_ratio_calls(
    spark: SparkSession, source: Source, *, calls: DataFrame | None = None
) -> DataFrame:
    """Compute the continuity ratio for each call, using :func:`build_annual_calls` by default.

    Also creates the ``pcp_continuity_ratio`` function so SQL users can reproduce any row.
    """
    tables = open_tables(spark, source)
    create_ratio_function(tables)
    return _evaluate_calls(
        tables,
        build_annual_calls(tables) if calls is None else calls,
        VISIT_CONTINUITY,
        "continuity_ratio",
    )


def standard_visit_count_calls(
    spark: SparkSession, source: Source, *, calls: DataFrame | None = None
) -> DataFrame:
    """Count standard visits for each call, using :func:`build_annual_calls` by default.

    Also creates the ``standard_visit_count`` function so SQL users can reproduce any row.
    """
    tables = open_tables(spark, source)
    create_count_function(tables)
    all_patients_view = replace(VISIT_CONTINUITY, source=STANDARD_VISITS)
    return _evaluate_calls(
        tables,
        build_annual_calls(tables) if calls is None else calls,
        all_patients_view,
        "standard_visits",
    )


def build_annual_calls(tables: Tables, year: int = REPORT_YEAR) -> DataFrame:
    """Build per-facility and network-wide calls for ``year``, plus default-range and empty-range control calls."""
    start = f"'{year:d}-01-01'"
    end = f"'{year:d}-12-31'"
    facility_calls_df = (
        tables["dim_facility"].selectExpr(start, end, "facility_id").toDF(*ARGUMENTS)
    )
    network_calls_df = tables.spark.sql(
        f"VALUES ('{DEFAULT_START}', '{DEFAULT_END}', NULL), ({start}, {end}, NULL), ({end}, {start}, NULL)"
    )
    return facility_calls_df.union(network_calls_df)


def _evaluate_calls(
    tables: Tables, calls: DataFrame, view: MetricView, measure: str
) -> DataFrame:
    """Pre-aggregate visits by day at facility and network level, then range-join the totals to the calls."""
    totals = view.totals(tables, ["facility_id", "admit_date"], [measure])
    scoped_df = totals.rows.selectExpr(
        "*", "explode(array_distinct(array(facility_id, NULL))) AS scope"
    )
    daily_df = totals.with_rows(scoped_df).condense(["scope", "admit_date"]).rows
    distinct_calls_df = calls.selectExpr(*ARGUMENTS).distinct()
    ranges_df = distinct_calls_df.selectExpr(
        "*", "to_date(p_start) AS first_day", "to_date(p_end) AS last_day"
    )
    matched_df = daily_df.join(
        ranges_df,
        F.expr("scope <=> p_facility AND admit_date BETWEEN first_day AND last_day"),
    )
    return totals.with_rows(matched_df.unionByName(calls, allowMissingColumns=True)).by(
        *ARGUMENTS
    )
