"""Tests for physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    NO_BROADCAST_CONF,
    executed_plans,
    get_executed_plan,
    sample_folder,
    settings,
)
from wardlight import Tables
from wardlight.continuity.definitions import ENCOUNTERS_ENRICHED
from wardlight.jobs import all_jobs
from wardlight.reports.definitions import OUTCOMES
from wardlight.session import materialize
from wardlight.warehouse.publish import register_star

JOBS = all_jobs()

# At this scale factor, only the patient dimension exceeds the broadcast threshold.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "100k"}
GENERATED_ROW_INDEX = "_tmp_metadata_row_index"


def find_fact_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_encounters" in line
    ]


def capture_fact_scan_plans(spark, job_name: str) -> tuple[list[str], list[str]]:
    """Run a job and return the plans for its sampled scans and full scans of fact_encounters."""
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_plans(spark) as plans:
        tables = Tables.in_folder(spark, sample_folder("sf0.1"))
        # Add providers with no encounters so dim_provider also exceeds the broadcast threshold.
        extra_providers_df = spark.range(50_000).selectExpr("string(id) AS provider_id")
        providers_df = materialize(
            tables["dim_provider"].unionByName(
                extra_providers_df, allowMissingColumns=True
            )
        )
        JOBS[job_name](spark, tables.replacing(dim_provider=providers_df))
    scan_plans = [
        plan for plan in plans for _ in re.findall("Location:.*fact_encounters", plan)
    ]
    return [plan for plan in scan_plans if "Sample" in plan], [
        plan for plan in scan_plans if "Sample" not in plan
    ]


def get_scanned_columns(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.split("ReadSchema:")[1]))


@pytest.mark.parametrize(
    "name",
    [
        "continuity_metrics_all_grains",
        "continuity_ratio_calls",
        "continuity_by_patient",
        "dashboard_filtered_kpis",
        "dashboard_filter_values",
        "drill_down_levels",
        "procedure_avg_los",
        "recent_monthly_volume",
        "audit_foreign_keys",
        "encounters_all_roles",
    ],
)
def test_single_fact_scan_without_nested_loop_joins_or_python_udfs(
    spark, awkward, either_route, name
):
    plan = get_executed_plan(JOBS[name](spark, awkward))
    assert len(find_fact_scans(plan)) == 1
    assert not re.search("NestedLoop|Cartesian|Python", plan)


@pytest.mark.parametrize(
    "name",
    ["provider_performance", "rank_providers_by_continuity", "facility_vs_region"],
)
def test_large_rankings_use_no_window_and_no_broadcast(spark, awkward, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert not re.search(
            "Window|SinglePartition|Broadcast",
            get_executed_plan(JOBS[name](spark, awkward)),
        )


def test_salted_join_preserves_column_pruning_and_predicate_pushdown(spark):
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        plan = get_executed_plan(
            JOBS["continuity_by_provider"](spark, sample_folder("sf0.1"))
        )
    (scan,) = find_fact_scans(plan)
    assert "_slice" in plan
    assert get_scanned_columns(scan) == {
        "patient_id",
        "provider_id",
        "visit_type_id",
        "admit_date",
        GENERATED_ROW_INDEX,
    }
    assert "GreaterThanOrEqual(admit_date,2023-01-01)" in scan


@pytest.mark.parametrize("stored", [False, True])
def test_filter_on_salted_view_is_pushed_down_to_scan(spark, stored):
    tables = (register_star if stored else Tables.in_folder)(
        spark, sample_folder("sf0.1")
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        view = ENCOUNTERS_ENRICHED.create_view(tables)
        plan = get_executed_plan(
            spark.sql(
                f"SELECT count_if(is_pcp_match) FROM {view} WHERE admit_date = '2024-03-01'"
            )
        )
    assert "_slice" in plan
    assert "EqualTo(admit_date,2024-03-01)" in find_fact_scans(plan)[0]


def test_duplicate_rows_are_distributed_across_partitions(spark, folder_of):
    rows_by_table = generate_edge_case_rows()
    valid_keys = {
        "patient_id": "PAT2",
        "provider_id": "PRV2",
        "facility_id": "FAC2",
        "visit_type_id": "V1",
    }
    folder = folder_of(
        **{
            **rows_by_table,
            "fact_encounters": rows_by_table["fact_encounters"]
            + [{"encounter_id": "X", **valid_keys}] * 6000,
        }
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **shuffle_conf}):
        joined_df = replace(ENCOUNTERS_ENRICHED, roles=["patient"], columns=["*"]).rows(
            Tables.in_folder(spark, folder)
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 6


def test_encounters_are_aggregated_before_joining_large_dimension(spark, awkward):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            OUTCOMES.query(Tables.in_folder(spark, awkward), ["specialty"], ["avg_los"])
        )
    join_subplan = plan[plan.index("Join") : plan.index(find_fact_scans(plan)[0])]
    assert "partial_sum" in join_subplan


@pytest.mark.parametrize("name", ["warehouse_setup", "continuity_assets_deploy"])
def test_hot_keys_are_detected_once_for_all_assets(spark, name):
    sampled_scans, _ = capture_fact_scan_plans(spark, name)
    assert len(sampled_scans) == 1


def test_dashboard_shuffles_encounters_once_on_salted_key(spark):
    _, (plan,) = capture_fact_scan_plans(spark, "overview_dashboard_refresh")
    shuffle_keys = set(
        re.findall(r"hashpartitioning\((.*)\)", re.sub(r"#\d+L?", "", plan))
    )
    assert {keys for keys in shuffle_keys if "spark_grouping_id" not in keys} == {
        "provider_id, _slice, 3"
    }


def test_analysis_report_scans_encounters_twice(spark):
    sampled_scans, full_scans = capture_fact_scan_plans(
        spark, "analysis_report_refresh"
    )
    assert (len(sampled_scans), len(full_scans)) == (0, 2)
