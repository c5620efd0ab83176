"""Test error bounds and invariants of jobs that are approximate or have more than one valid result."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, expected_rows, sample_folder
from wardlight import Tables
from wardlight.models.readmission_risk import readmission_risk_model
from wardlight.quality.pcp_repairs import assign_missing_pcp
from wardlight.reports.costs import charge_percentiles_approx
from wardlight.reports.volume import distinct_patients_approx

RATE_BY_DIAGNOSIS_SQL = """
    WITH once AS (SELECT DISTINCT * FROM fact_encounters WHERE readmitted_30d IS NOT NULL),
         training AS (FROM once WHERE year(admit_date) < 2025)
    SELECT readmitted_30d, coalesce(rate, (SELECT avg(readmitted_30d) FROM training))
    FROM once LEFT JOIN (SELECT primary_icd10_code, avg(readmitted_30d) AS rate FROM training GROUP BY 1)
    USING (primary_icd10_code) WHERE year(admit_date) >= 2025
"""


def roc_auc(labels, scores) -> float:
    is_positive = np.array(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_risk_model_is_calibrated_and_beats_diagnosis_baseline_without_label_leakage(
    spark,
):
    folder = sample_folder("sf0.01")
    tables = Tables.in_folder(spark, folder)
    risk_df = readmission_risk_model(spark, tables)
    labels, scores = zip(
        *risk_df.where("readmitted_30d IS NOT NULL").drop("encounter_id").collect()
    )
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.01)
    assert (
        roc_auc(labels, scores)
        > roc_auc(*zip(*expected_rows(folder, RATE_BY_DIAGNOSIS_SQL))) + 0.03
    )

    flipped_label = F.expr(
        "IF(admit_date >= '2025-01-01', 1 - readmitted_30d, readmitted_30d)"
    )
    flipped_tables = tables.replacing(
        fact_encounters=tables.fact.withColumn(
            "readmitted_30d", flipped_label
        ).repartition(5)
    )
    assert_rows_equal(
        readmission_risk_model(spark, flipped_tables).drop("readmitted_30d"),
        risk_df.drop("readmitted_30d"),
    )


def test_scores_each_encounter_after_training_cutoff_once(spark, awkward, either_route):
    risk_df = readmission_risk_model(spark, awkward).selectExpr(
        "encounter_id", "readmitted_30d", "risk > 0 AND risk < 1"
    )
    reference_sql = "SELECT DISTINCT encounter_id, readmitted_30d, true FROM fact_encounters WHERE year(admit_date) >= 2025"
    assert_rows_equal(risk_df, expected_rows(awkward, reference_sql))


@pytest.mark.parametrize("flags", [[], [0, 0], [1], [0, 1], [0, 0, 1, None]])
def test_risk_model_handles_minimal_training_data(spark, folder_of, flags):
    training_date = pd.Timestamp("2024-05-05").date()
    scoring_date = pd.Timestamp("2025-05-05").date()
    rows = [
        {"encounter_id": f"E{i}", "admit_date": training_date, "readmitted_30d": flag}
        for i, flag in enumerate(flags)
    ]
    folder = folder_of(
        fact_encounters=[
            *rows,
            {"encounter_id": "new", "admit_date": scoring_date, "patient_age": 80},
        ]
    )
    ((encounter_id, _, risk),) = readmission_risk_model(spark, folder).collect()
    assert encounter_id == "new" and 0 <= risk <= 1


def test_approximate_percentiles_are_within_rank_error_bound(spark, awkward):
    for folder in (awkward, sample_folder("sf0.1")):
        charges_sql = "SELECT facility_id, list(total_charges) FROM fact_encounters WHERE total_charges NOT NULL GROUP BY 1"
        charges_by_facility = dict(expected_rows(folder, charges_sql))
        estimates = charge_percentiles_approx(spark, folder).collect()
        assert {row.facility_id: row.encounters for row in estimates} == {
            key: len(charges) for key, charges in charges_by_facility.items()
        }
        for facility_id, encounter_count, *percentiles in estimates:
            charges = np.array(charges_by_facility[facility_id])
            for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
                assert (charges < estimate).sum() <= (
                    quantile + 0.002
                ) * encounter_count + 1
                assert (charges <= estimate).sum() >= (
                    quantile - 0.002
                ) * encounter_count - 1


def test_distinct_patient_estimates_are_within_three_percent(spark, awkward, empty):
    exact_counts_sql = """
        SELECT ['region_month', 'region', 'total'][1 + grouping(region) + grouping(month)], region, month, count(*),
               count(DISTINCT patient_id)
        FROM (SELECT *, date_trunc('month', admit_date)::DATE AS month FROM fact_encounters)
        JOIN dim_facility USING (facility_id) GROUP BY ROLLUP (region, month)
    """
    for folder in (empty, awkward, sample_folder("sf0.1")):
        expected = {
            row[:-1]: row[-1] for row in expected_rows(folder, exact_counts_sql)
        }
        estimated = {
            row[:-1]: row[-1]
            for row in distinct_patients_approx(spark, folder).collect()
        }
        assert estimated == pytest.approx(expected, rel=0.03)


def test_distinct_patient_estimates_are_invariant_to_duplicates_order_and_partitioning(
    spark,
):
    tables = Tables.in_folder(spark, sample_folder("sf0.1"))
    group_df = tables.fact.selectExpr(
        "patient_id", "'FAC001' AS facility_id", "DATE '2024-01-01' AS admit_date"
    )
    input_dfs = [
        group_df.coalesce(1),
        group_df.orderBy("patient_id").coalesce(1),
        group_df.union(group_df),
    ]
    estimate_dfs = [
        distinct_patients_approx(spark, tables.replacing(fact_encounters=df))
        for df in input_dfs
    ]
    assert len({row.patients for df in estimate_dfs for row in df.collect()}) == 1


def test_assigns_missing_pcps_from_home_facility(spark, awkward, either_route):
    candidates_sql = """
        SELECT patient_id, list(provider_id) FILTER (provider_id NOT NULL)
        FROM (FROM dim_patient ANTI JOIN dim_provider ON provider_id = assigned_pcp_id)
        LEFT JOIN dim_provider ON is_pcp AND primary_facility_id = home_facility_id GROUP BY 1
    """
    candidates = dict(expected_rows(awkward, candidates_sql))
    assignments = assign_missing_pcp(spark, awkward).collect()
    assert sorted(row.patient_id for row in assignments) == sorted(candidates)
    for row in assignments:
        assert row.candidates == len(candidates[row.patient_id] or [])
        assert row.new_pcp_id in (candidates[row.patient_id] or [None])


def test_pcp_assignment_is_balanced_and_deterministic(spark, folder_of):
    patients = [{"patient_id": f"P{i}", "home_facility_id": "F"} for i in range(4000)]
    providers = [
        {"provider_id": provider_id, "primary_facility_id": "F", "is_pcp": True}
        for provider_id in "abcd"
    ]
    folder = folder_of(dim_patient=patients, dim_provider=providers)
    assignments_df = assign_missing_pcp(spark, folder)
    patients_per_pcp = Counter(row.new_pcp_id for row in assignments_df.collect())
    assert patients_per_pcp == pytest.approx(dict.fromkeys("abcd", 1000), rel=0.1)
    reversed_folder = folder_of(
        dim_patient=patients[::-1], dim_provider=providers[::-1]
    )
    assert_rows_equal(assign_missing_pcp(spark, reversed_folder), assignments_df)
    assert (
        not assign_missing_pcp(spark, folder, seed=1)
        .exceptAll(assignments_df)
        .isEmpty()
    )
