"""Business rule audits for encounters, patients and providers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import literals
from wardlight.plans.roles import join_roles
from wardlight.schema import ENCOUNTER_TYPES, PAYER_TYPES
from wardlight.sources.tables import Source, open_tables

# Keyed by rule name. A condition that evaluates to null because of a missing value is not a violation.
VIOLATION_CONDITIONS = {
    "stay_mismatch": "length_of_stay_days != datediff(discharge_date, admit_date)",
    "negative_stay": "length_of_stay_days < 0",
    "outpatient_stay": "encounter_type = 'Outpatient' AND length_of_stay_days != 0",
    "death_and_readmit": "mortality_flag = 1 AND readmitted_30d = 1",
    "complication_type": "(complication_flag = 1) = (complication_type IS NULL)",
    "paid_over_charges": "total_paid > total_charges",
    "age_range": "patient_age NOT BETWEEN 0 AND 99",
    "encounter_type": f"encounter_type NOT IN ({literals(ENCOUNTER_TYPES)})",
    "payer_type": f"payer_type NOT IN ({literals(PAYER_TYPES)})",
}


def encounter_rule_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per encounter and violated column rule, with duplicates removed."""
    invalid_df = open_tables(spark, source).fact.filter(
        " OR ".join(f"({condition})" for condition in VIOLATION_CONDITIONS.values())
    )
    violation_exprs = ", ".join(
        f"IF({condition}, '{rule}', NULL)"
        for rule, condition in VIOLATION_CONDITIONS.items()
    )
    return (
        invalid_df.selectExpr(
            "encounter_id", f"explode(array({violation_exprs})) AS rule"
        )
        .filter("rule IS NOT NULL")
        .distinct()
    )


def star_consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the checked rows and violations for each cross-table consistency rule.

    A row is checked only if the referenced row exists and none of the compared values is null.
    """
    tables = open_tables(spark, source)
    providers = tables["dim_provider"]
    patient_encounters_df = join_roles(tables, tables.fact, ["patient"]).selectExpr(
        "*", "1 AS count"
    )
    provider_facility_counts_df = (
        tables.fact.groupBy("provider_id", "facility_id")
        .count()
        .join(providers, "provider_id")
    )
    panel_sizes_df = (
        tables["dim_patient"]
        .groupBy(F.expr("assigned_pcp_id AS provider_id"), "home_facility_id")
        .count()
    )
    pcp_counts_df = (
        providers.filter("primary_facility_id IS NOT NULL")
        .groupBy("primary_facility_id")
        .agg(F.expr("count_if(is_pcp) AS pcps"), F.expr("1 AS count"))
    )
    rule_results = (
        _count_rule_violations(
            patient_encounters_df,
            seen_at_home="facility_id = home_facility_id",
            sex_agrees="patient_sex = registered_sex",
        ),
        _count_rule_violations(
            provider_facility_counts_df,
            attending_on_site="facility_id = primary_facility_id",
        ),
        _count_rule_violations(
            panel_sizes_df.join(providers, "provider_id"),
            pcp_at_home="home_facility_id = primary_facility_id",
            pcp_flagged="is_pcp",
        ),
        _count_rule_violations(pcp_counts_df, facility_has_pcp="pcps > 0"),
    )
    return reduce(DataFrame.union, rule_results)


def _count_rule_violations(df: DataFrame, **pass_conditions: str) -> DataFrame:
    """Count the checked and violating rows per rule, weighting each row of ``df`` by its ``count`` column."""
    result_structs = ", ".join(
        f"struct('{rule}' AS rule, "
        f"coalesce(sum(count) FILTER (WHERE ({condition}) IS NOT NULL), 0) AS checked_rows, "
        f"coalesce(sum(count) FILTER (WHERE NOT ({condition})), 0) AS broken_rows)"
        for rule, condition in pass_conditions.items()
    )
    return df.selectExpr(f"array({result_structs}) AS verdicts").selectExpr(
        "inline(verdicts)"
    )
