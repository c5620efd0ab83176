"""Reports on charges and payments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numbers import band
from wardlight.functions.quoting import literal, literals
from wardlight.operators.percentiles import exact_percentiles
from wardlight.plans.measures import PartialTotals, mean_over_all_rows
from wardlight.plans.metric_view import Report
from wardlight.plans.roles import join_roles
from wardlight.reports.definitions import MEAN_PAID, OUTCOMES
from wardlight.sources.tables import Source, Tables, open_tables


@dataclass(frozen=True)
class AgeBands:
    """Age bands with exclusive upper ``edges``, for encounters whose ``patient_age`` passes the ``applies`` filter."""

    edges: Sequence[int]
    labels: Sequence[str]
    applies: str = "true"


AGE_PROFILES = {
    "adult": AgeBands((40, 65), ("<40", "40-64", "65+")),
    "pediatric": AgeBands(
        (1, 5, 13),
        ("<1 (infant)", "1-4", "5-12", "13-18"),
        "patient_age BETWEEN 0 AND 18",
    ),
}


def cost_by_age_band(
    spark: SparkSession,
    source: Source,
    *,
    profiles: Mapping[str, AgeBands] = AGE_PROFILES,
) -> DataFrame:
    """Return mean charges, payments and unpaid gap by age band. An encounter counts in every matching profile."""
    return OUTCOMES.report(open_tables(spark, source), build_age_band_report(profiles))


def build_age_band_report(profiles: Mapping[str, AgeBands] = AGE_PROFILES) -> Report:
    def aggregate_by_band(totals: PartialTotals, tables: Tables) -> DataFrame:
        map_entries = ", ".join(
            f"{literal(name)}, IF({bands.applies}, {band('patient_age', bands.edges, bands.labels)}, NULL)"
            for name, bands in profiles.items()
        )
        banded_df = totals.condense(["patient_age"]).rows.selectExpr(
            "*", f"explode(map({map_entries})) AS (profile, age_band)"
        )
        return totals.with_rows(banded_df.filter("age_band IS NOT NULL")).by(
            "profile", "age_band"
        )

    return Report(
        ["patient_age"],
        ["encounters", "avg_charges", "avg_paid", "avg_unpaid_gap"],
        aggregate_by_band,
    )


def cost_vs_outcome(spark: SparkSession, source: Source) -> DataFrame:
    """Return each facility's mean payment and readmissions per 100 encounters, for a scatter plot."""
    measures = {
        "avg_paid": MEAN_PAID,
        "readmit_rate": mean_over_all_rows("readmitted_30d").percent(),
    }
    return OUTCOMES.query(open_tables(spark, source), ["facility_name"], measures)


def paid_by_payer(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean payment per encounter for each payer, rounded to whole dollars."""
    measures = {"encounters": "encounters", "avg_paid": MEAN_PAID.rounded(0)}
    payers = OUTCOMES.query(open_tables(spark, source), ["payer_type"], measures)
    return payers.selectExpr("payer_type", "encounters", "bigint(avg_paid) AS avg_paid")


def charge_percentiles(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute exact, interpolated percentiles of billed charges for each clinical category."""
    tables = open_tables(spark, source)
    encounters = join_roles(tables, tables.fact, ["diagnosis"])
    quantiles = {f"p{percent}": percent / 100 for percent in percents}
    return exact_percentiles(
        encounters,
        ["clinical_category"],
        "total_charges",
        quantiles,
        count_as="encounters",
    )


def charge_percentiles_approx(
    spark: SparkSession,
    source: Source,
    *,
    percents: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute approximate percentiles of billed charges for each facility id in one pass.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times the group size.
    """
    quantiles = literals(percent / 100 for percent in percents)
    billed_df = open_tables(spark, source).fact.filter("total_charges IS NOT NULL")
    percentiles_df = billed_df.groupBy("facility_id").agg(
        F.expr("count(*) AS encounters"),
        F.expr(
            f"percentile_approx(total_charges, array({quantiles}), {round(1 / rank_error)}) AS estimates"
        ),
    )
    percentile_exprs = (
        f"estimates[{index}] AS p{percent}" for index, percent in enumerate(percents)
    )
    return percentiles_df.selectExpr("facility_id", "encounters", *percentile_exprs)
