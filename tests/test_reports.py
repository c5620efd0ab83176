"""Tests for report options, edge cases in metric definitions, and the tables written by refresh jobs."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import assert_rows_equal, expected_rows, run_with_crashes
from wardlight import Tables
from wardlight.operators.filters import FilterSelection
from wardlight.plans.measures import least
from wardlight.reports import dashboard, drill, expected_sql, outcomes, rankings, volume
from wardlight.reports.analysis_report import analysis_report_refresh
from wardlight.reports.definitions import OUTCOMES


def encounters(count: int, readmits: int = 0, **columns) -> list[dict]:
    return [
        {"encounter_id": "E", "readmitted_30d": int(index < readmits), **columns}
        for index in range(count)
    ]


def facilities(*names: str) -> list[dict]:
    return [
        {"facility_id": name, "facility_name": name, "region": "R"} for name in names
    ]


def make_providers(*names: str) -> list[dict]:
    return [{"provider_id": name, "provider_name": name} for name in names]


def test_measure_is_pooled_but_benchmark_is_mean_of_rates(
    spark, folder_of, either_route
):
    fact_rows = encounters(2, 1, facility_id="a") + encounters(10, 1, facility_id="b")
    folder = folder_of(fact_encounters=fact_rows, dim_facility=facilities("a", "b"))
    assert_rows_equal(
        OUTCOMES.query(
            Tables.in_folder(spark, folder), ["region"], ["readmission_rate"]
        ),
        [("R", 200 / 12)],
    )
    assert_rows_equal(
        outcomes.facility_vs_region(spark, folder),
        [("R", "a", 50.0, 20.0), ("R", "b", 10.0, -20.0)],
    )


def test_benchmark_difference_rounds_half_away_from_zero(spark, folder_of):
    fact_rows = encounters(1000, 1, facility_id="a") + encounters(
        1000, 8, facility_id="b"
    )
    result_df = outcomes.facility_vs_region(
        spark, folder_of(fact_encounters=fact_rows, dim_facility=facilities("a", "b"))
    )
    assert_rows_equal(result_df, [("R", "a", 0.1, -0.4), ("R", "b", 0.8, 0.4)])


def test_encounter_threshold_is_inclusive_for_performance_and_exclusive_for_complications(
    spark, folder_of
):
    fact_rows = [
        row
        for count in (199, 200, 201)
        for row in encounters(count, provider_id=str(count))
    ]
    folder = folder_of(
        fact_encounters=fact_rows, dim_provider=make_providers("199", "200", "201")
    )
    assert_rows_equal(
        rankings.provider_performance(spark, folder).select("enc"), [(200,), (201,)]
    )
    assert_rows_equal(
        rankings.rank_providers_by_complication(spark, folder).select("enc"), [(201,)]
    )


def test_tied_rates_share_percentile_but_not_quartile(spark, folder_of, either_route):
    counts_by_provider = {
        "a": (4, 1),
        "b": (8, 2),
        "c": (12, 3),
        "d": (2, 0),
        "e": (2, 2),
    }
    fact_rows = [
        row
        for name, counts in counts_by_provider.items()
        for row in encounters(*counts, provider_id=name)
    ]
    folder = folder_of(
        fact_encounters=fact_rows, dim_provider=make_providers(*counts_by_provider)
    )
    ranked_df = rankings.provider_performance(spark, folder, min_encounters=1)
    expected = [
        ("d", 0.0, 1),
        ("a", 0.25, 1),
        ("b", 0.25, 2),
        ("c", 0.25, 3),
        ("e", 1.0, 4),
    ]
    assert_rows_equal(
        ranked_df.select("provider_name", "readmit_pctile", "readmit_quartile"),
        expected,
    )


def test_top_n_ranking_keeps_ties(spark, folder_of):
    fact_rows = [
        row
        for name, readmits in zip("abc", (2, 2, 1))
        for row in encounters(4, readmits, facility_id=name)
    ]
    folder = folder_of(fact_encounters=fact_rows, dim_facility=facilities(*"abc"))
    top_df = rankings.rank_facilities_by_readmit(spark, folder, min_encounters=4, top=1)
    assert_rows_equal(top_df, [("a", 50.0, 4, 1), ("b", 50.0, 4, 1)])


def test_monthly_reports_handle_missing_months(spark, folder_of):
    monthly_counts = {date(2024, 1, 1): 10, date(2024, 2, 1): 20, date(2024, 4, 1): 60}
    fact_rows = [
        row
        for month_start, count in monthly_counts.items()
        for row in encounters(count, admit_date=month_start.replace(day=29))
    ]
    folder = folder_of(fact_encounters=fact_rows)
    trend_df = outcomes.outcome_trend(spark, folder).select(
        "encounters", "mom_change", "rolling_3mo"
    )
    assert_rows_equal(trend_df, [(10, None, 10.0), (20, 10, 15.0), (60, 40, 30.0)])
    assert_rows_equal(
        volume.recent_monthly_volume(spark, folder, months=3),
        list(monthly_counts.items())[1:],
    )
    assert_rows_equal(
        volume.recent_monthly_volume(spark, folder, months=1, as_of="2024-02-03"),
        [(date(2024, 2, 1), 20)],
    )


def test_metric_view_groups_by_role_playing_dimensions(spark, awkward, either_route):
    group_columns = [
        "pcp_specialty",
        "home_region",
        "provider_region",
        "registered_sex",
    ]
    expected_query = """
        SELECT pcp.specialty, home.region, practice.region, p.patient_sex, count(*) FROM fact_encounters e
        JOIN dim_patient p USING (patient_id) JOIN dim_provider attending USING (provider_id)
        JOIN dim_provider pcp ON pcp.provider_id = assigned_pcp_id
        JOIN dim_facility home ON home.facility_id = home_facility_id
        JOIN dim_facility practice ON practice.facility_id = attending.primary_facility_id GROUP BY ALL
    """
    assert_rows_equal(
        OUTCOMES.query(Tables.in_folder(spark, awkward), group_columns, ["encounters"]),
        expected_rows(awkward, expected_query),
    )


def test_rejects_unknown_measures_and_roles(spark, awkward):
    with pytest.raises(ValueError, match="no measures"):
        OUTCOMES.query(Tables.in_folder(spark, awkward), [], ["profit"])
    with pytest.raises(ValueError, match="Unknown roles"):
        drill.encounters_all_roles(spark, awkward, roles=["landlord"])


def test_only_requested_roles_require_dimension_match(spark, awkward):
    expected_query = """
        SELECT encounter_id, provider_name FROM fact_encounters
        JOIN dim_patient USING (patient_id) JOIN dim_provider pcp ON pcp.provider_id = assigned_pcp_id
    """
    assert_rows_equal(
        drill.encounters_all_roles(spark, awkward, roles=["pcp"]),
        expected_rows(awkward, expected_query),
    )


def test_widget_aggregate_applies_grouping_measures_threshold_and_filters(
    spark, awkward, either_route
):
    widget_df = dashboard.widget_aggregate(
        spark,
        awkward,
        by=["payer_type"],
        measures={"shortest": least("length_of_stay_days"), "stay": "avg_los"},
        min_encounters=30,
        selection=FilterSelection(
            {"clinical_category": ["Airways", None]}, start="2024-01-01"
        ),
    )
    expected_query = f"""
        SELECT payer_type, min(length_of_stay_days), avg(length_of_stay_days) FROM ({expected_sql.ENCOUNTERS_BASE})
        WHERE coalesce(clinical_category, 'Airways') = 'Airways' AND year(admit_date) >= 2024
        GROUP BY 1 HAVING count(*) >= 30
    """
    assert not widget_df.isEmpty()
    assert_rows_equal(widget_df, expected_rows(awkward, expected_query))


def test_custom_cross_filter_selection_and_drill_through_path(spark, frame, awkward):
    base_df = dashboard.encounters_base(
        spark, awkward, selection=FilterSelection({"region": [None]})
    )
    filtered_df = dashboard.dashboard_cross_filter(
        spark, awkward, picked=frame([(None,)], "region string")
    )
    assert_rows_equal(filtered_df.drop("avg_los"), base_df.groupBy("specialty").count())
    *path, expected_count = base_df.groupBy(*drill.DRILL_LEVELS).count().first()
    assert (
        drill.drill_through_encounters(spark, awkward, path=path).count()
        == expected_count
    )
    assert (
        drill.drill_through_encounters(spark, awkward, path=["Glass Lakes"])
        .first()
        .region
        == "Glass Lakes"
    )


def test_dashboard_refresh_overwrites_all_output_tables(spark, awkward, empty, schema):
    dashboard.overview_dashboard_refresh(spark, empty, schema=schema)
    points_df = dashboard.overview_dashboard_refresh(spark, awkward, schema=schema)
    assert_rows_equal(
        points_df, expected_rows(awkward, expected_sql.OVERVIEW_DASHBOARD_REFRESH)
    )
    scorecard_df, filter_values_df = (
        spark.table(f"{schema}.overview_{name}")
        for name in ("provider_scorecard", "filter_values")
    )
    assert_rows_equal(
        scorecard_df, expected_rows(awkward, expected_sql.PROVIDER_SCORECARD)
    )
    assert_rows_equal(
        filter_values_df, expected_rows(awkward, expected_sql.DASHBOARD_FILTER_VALUES)
    )


def test_report_refresh_can_be_rerun_after_crash(spark, awkward, schema):
    options = {"schema": schema, "min_encounters": 10**6, "horizon": "2026-02-01"}
    summary_df, _ = run_with_crashes(
        lambda: analysis_report_refresh(spark, awkward, **options), 4, stops=1
    )
    row_counts = dict(summary_df.collect())
    assert row_counts.pop("provider_performance") == 0
    assert row_counts.pop("volume_forecast") == row_counts["outcome_trend"] + 2
    for name in row_counts:
        assert_rows_equal(
            spark.table(f"{schema}.{name}"),
            expected_rows(awkward, getattr(expected_sql, name.upper())),
        )
