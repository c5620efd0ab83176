"""Test that all implementations of the PCP continuity metric return the same results."""

from __future__ import annotations

import os
from datetime import date
from unittest.mock import patch

import pytest

from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    Stopped,
    assert_rows_equal,
    expected_rows,
    get_executed_plan,
    drop_catalog_entries,
    run_with_crashes,
)
from wardlight import Tables
from wardlight.continuity import calls, expected_sql, reports, sql_assets
from wardlight.continuity.incremental import (
    MonthlyContinuity,
    continuity_incremental_refresh,
)
from wardlight.continuity.reassignments import (
    continuity_after_reassignment,
    patient_pcp_history,
)
from wardlight.operators.joins import estimate_size_bytes
from wardlight.sources.store import Store
from wardlight.warehouse.publish import register_star


@pytest.fixture
def clinic(folder_of) -> str:
    def make_visit(
        patient: str,
        provider: str,
        admit_date: date,
        visit_type: str = "office",
        facility: str | None = "F",
    ) -> dict:
        keys = {
            "patient_id": patient,
            "provider_id": provider,
            "facility_id": facility,
            "visit_type_id": visit_type,
        }
        return {
            "encounter_id": f"{patient} {admit_date}",
            "admit_date": admit_date,
            **keys,
        }

    return folder_of(
        fact_encounters=[
            make_visit("loyal", "a", date(2023, 1, 1)),
            make_visit("loyal", "b", date(2025, 12, 31), facility=None),
            make_visit("loyal", "a", date(2022, 12, 31)),
            make_visit("loyal", "a", date(2024, 1, 1), visit_type="phone"),
            make_visit("without PCP", "a", date(2024, 1, 1)),
            make_visit("stranger", "a", date(2024, 1, 1)),
        ],
        dim_patient=[
            {"patient_id": "loyal", "assigned_pcp_id": "a"},
            {"patient_id": "without PCP"},
        ],
        dim_provider=[
            {"provider_id": provider_id, "provider_name": "Namesake"}
            for provider_id in "ab"
        ],
        dim_facility=[{"facility_id": "F"}],
        dim_visit_type=[
            {"visit_type_id": "office", "is_standard": True},
            {"visit_type_id": "phone"},
        ],
    )


def test_scalar_functions_handle_edge_cases(spark, clinic):
    sql_assets.deploy(Tables.in_folder(spark, clinic))
    cases = {
        "pcp_continuity_ratio()": 1 / 3,
        "standard_visit_count()": 4,
        "pcp_continuity_ratio(p_facility => 'F')": 1 / 2,
        "standard_visit_count('2022-01-01')": 5,
        "pcp_continuity_ratio('2025-01-01', '2024-01-01')": None,
        "standard_visit_count('2025-01-01', '2024-01-01')": 0,
        "standard_visit_count(p_facility => '')": 0,
    }
    assert {call: spark.sql(f"SELECT {call}").first()[0] for call in cases} == cases


def test_call_with_literal_arguments_scans_once_and_pushes_down_filters(spark, clinic):
    function_name = sql_assets.create_count_function(Tables.in_folder(spark, clinic))
    plan = get_executed_plan(spark.sql(f"SELECT {function_name}(p_facility => 'F')"))
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "admit_date" in line
    ]
    assert (
        "EqualTo(facility_id,F)" in scan
        and "GreaterThanOrEqual(admit_date,2023-01-01)" in scan
    )


def test_sql_functions_match_batch_job_results(spark, awkward, either_route):
    jobs = {
        "pcp_continuity_ratio": calls.continuity_ratio_calls,
        "standard_visit_count": calls.standard_visit_count_calls,
    }
    for function_name, job in jobs.items():
        expected_df = job(spark, awkward)
        calls_df = calls.build_annual_calls(Tables.in_folder(spark, awkward))
        assert_rows_equal(
            spark.sql(
                f"SELECT *, {function_name}(p_start, p_end, p_facility) FROM {{asked}}",
                asked=calls_df,
            ),
            expected_df,
        )


def test_persistent_assets_work_across_sessions_and_can_be_redeployed(
    spark, awkward, schema, either_route
):
    published_tables = register_star(spark, awkward, schema)
    sql_assets.deploy(published_tables)
    smoke_test_df = sql_assets.continuity_assets_deploy(spark, published_tables)
    assert_rows_equal(
        smoke_test_df, expected_rows(awkward, expected_sql.CONTINUITY_ASSETS_DEPLOY)
    )

    other_session = spark.newSession()
    other_session.sql(f"USE {schema}")
    by_provider_df = other_session.sql("SELECT * FROM pcp_continuity_by_provider()")
    assert_rows_equal(
        by_provider_df, expected_rows(awkward, expected_sql.CONTINUITY_BY_PROVIDER)
    )
    assert other_session.catalog.getTable(f"{schema}.encounters_enriched").description

    grain = {"region,encounter_month": ["region", "encounter_month"]}
    expected_df = reports.continuity_metrics_all_grains(spark, awkward, grains=grain)
    metrics_df = other_session.table(f"{schema}.pcp_continuity_metrics").filter(
        "grain = 'region,encounter_month'"
    )
    assert_rows_equal(metrics_df.select(*expected_df.columns), expected_df)


def test_provider_name_variant_does_not_overwrite_shared_function(
    spark, clinic, empty, schema
):
    sql_assets.continuity_by_provider(spark, clinic)
    sql_assets.continuity_by_provider_name(spark, empty)
    assert spark.sql("SELECT * FROM pcp_continuity_by_provider()").count() == 2

    published_tables = register_star(spark, os.path.relpath(clinic))
    assert_rows_equal(
        sql_assets.continuity_by_provider_name(spark, published_tables, schema=schema),
        [("Namesake", 3, 1, 1 / 3)],
    )
    assert spark.catalog.functionExists(f"{schema}.pcp_continuity_by_provider_name")


def test_incremental_refresh_matches_full_rebuild_after_crashes_and_reruns(
    spark, awkward, schema
):
    tables = Tables.in_folder(spark, awkward)
    partial_tables = tables.replacing(
        encounter_feed=tables["encounter_feed"].filter("change_id % 2 = 0")
    )
    run_with_crashes(
        lambda: continuity_incremental_refresh(spark, partial_tables, schema=schema),
        stops=3,
    )
    drop_catalog_entries(spark, schema)
    for _ in range(2):
        refreshed_df = continuity_incremental_refresh(spark, awkward, schema=schema)
        assert_rows_equal(
            refreshed_df,
            expected_rows(awkward, expected_sql.CONTINUITY_INCREMENTAL_REFRESH),
        )


@pytest.mark.parametrize(
    "job", [continuity_incremental_refresh, continuity_after_reassignment]
)
def test_refresh_detects_pcp_changes_and_skips_writes_when_unchanged(
    spark, awkward, folder_of, schema, job
):
    initial_df = job(spark, awkward, schema=schema)
    with patch.object(Store, "write", side_effect=AssertionError):
        assert_rows_equal(job(spark, awkward, schema=schema), initial_df)

    rows_by_table = generate_edge_case_rows()
    for patient in rows_by_table["dim_patient"][::5]:
        patient["assigned_pcp_id"] = None
    updated_folder = folder_of(**rows_by_table)
    assert_rows_equal(
        job(spark, updated_folder, schema=schema),
        expected_rows(updated_folder, getattr(expected_sql, job.__name__.upper())),
    )


@pytest.fixture
def one_visit(folder_of):
    """Return a factory for tables with one visit by a patient whose PCP is ``a``, plus provider updates in the feed."""
    keys = {
        "encounter_id": "E",
        "patient_id": "p",
        "facility_id": "F",
        "visit_type_id": "office",
    }
    visit = {**keys, "admit_date": date(2024, 1, 1)}
    return lambda initial_provider, *feed_providers: folder_of(
        fact_encounters=[{**visit, "provider_id": initial_provider}],
        encounter_feed=[
            {**visit, "provider_id": provider_id, "change_id": i}
            for i, provider_id in enumerate(feed_providers)
        ],
        dim_patient=[{"patient_id": "p", "assigned_pcp_id": "a"}],
        dim_provider=[{"provider_id": provider_id} for provider_id in "ab"],
        dim_facility=[{"facility_id": "F"}],
        dim_visit_type=[{"visit_type_id": "office", "is_standard": True}],
    )


@pytest.mark.parametrize(
    "job", [continuity_incremental_refresh, continuity_after_reassignment]
)
def test_refresh_detects_corrected_fact_table_of_same_size(
    spark, one_visit, schema, job
):
    original_tables, corrected_tables = (
        Tables.in_folder(spark, one_visit(provider)) for provider in "ba"
    )
    assert estimate_size_bytes(original_tables.fact) == estimate_size_bytes(
        corrected_tables.fact
    )
    assert_rows_equal(
        job(spark, original_tables, schema=schema).select(
            "standard_visits", "matched_visits"
        ),
        [(1, 0)],
    )
    assert_rows_equal(
        job(spark, corrected_tables, schema=schema).select(
            "standard_visits", "matched_visits"
        ),
        [(1, 1)],
    )


def test_resuming_crashed_first_refresh_retracts_corrected_fact_row(
    spark, one_visit, schema
):
    with patch.object(MonthlyContinuity, "settle", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        continuity_incremental_refresh(spark, one_visit("b", "a"), schema=schema)
    resumed_df = continuity_incremental_refresh(
        spark, one_visit("a", "a"), schema=schema
    )
    assert_rows_equal(resumed_df.select("standard_visits", "matched_visits"), [(1, 1)])


@pytest.mark.parametrize("job", [patient_pcp_history, continuity_after_reassignment])
def test_late_arriving_reassignments_match_single_run_after_crashes(
    spark, awkward, schema, job
):
    tables = Tables.in_folder(spark, awkward)
    partial_tables = tables.replacing(
        pcp_reassignments=tables["pcp_reassignments"].filter("reassignment_id > 4e5")
    )
    run_with_crashes(lambda: job(spark, partial_tables, schema=schema), 3, stops=1)
    drop_catalog_entries(spark, schema)
    result_df, _ = run_with_crashes(lambda: job(spark, awkward, schema=schema), stops=1)
    assert_rows_equal(
        result_df, expected_rows(awkward, getattr(expected_sql, job.__name__.upper()))
    )
    assert_rows_equal(spark.table(f"{schema}.{job.__name__}"), result_df)


def test_history_starts_new_period_only_when_pcp_changes(spark, folder_of, schema):
    jan, feb, mar, apr = (date(2024, month, 1) for month in range(1, 5))
    reassignments = [
        ("p", "a", jan),
        ("p", "wrong", feb),
        ("p", None, feb),
        ("p", None, mar),
        ("p", "a", apr),
    ]
    reassignments += [("p", "undated", None), ("stranger", "a", jan)]
    columns = ("reassignment_id", "patient_id", "new_pcp_id", "effective_date")
    folder = folder_of(
        dim_patient=[{"patient_id": "p", "assigned_pcp_id": "a"}],
        pcp_reassignments=[
            dict(zip(columns, (i, *row))) for i, row in enumerate(reassignments)
        ],
    )
    expected_periods = [
        ("p", "a", None, feb),
        ("p", None, feb, apr),
        ("p", "a", apr, None),
    ]
    assert_rows_equal(
        patient_pcp_history(spark, folder, schema=schema), expected_periods
    )
    assert_rows_equal(
        spark.table(f"{schema}.patient_pcp_history_quarantine").select(
            "reassignment_id"
        ),
        [(5,), (6,)],
    )
