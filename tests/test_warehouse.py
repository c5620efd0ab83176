"""Tests for warehouse publishing and loading: stored output, input validation and crash recovery."""

from __future__ import annotations

import re
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    executed_plans,
    expected_rows,
    get_executed_plan,
    drop_catalog_entries,
    run_with_crashes,
    settings,
)
from wardlight import Tables
from wardlight.facilities.gold import publish_gold
from wardlight.reports.expected_sql import ENCOUNTERS_BASE
from wardlight.schema import FACT_ENCOUNTERS, STAR_TABLES
from wardlight.sources.feed import get_changes_with_key, get_changes_without_key
from wardlight.sources.store import Store
from wardlight.warehouse import expected_sql, merge_load
from wardlight.warehouse.append_load import encounter_append_load
from wardlight.warehouse.feed_load import warehouse_feed_load
from wardlight.warehouse.merge_load import encounter_merge_load
from wardlight.warehouse.mixed_star import mixed_star_assets_deploy
from wardlight.warehouse.publish import (
    publish_star,
    star_schema_publish,
    warehouse_setup,
)


@pytest.fixture
def tables(spark, awkward) -> Tables:
    return Tables.in_folder(spark, awkward)


def test_warehouse_setup_recovers_from_crash(spark, awkward, tables, schema, caplog):
    options = {"schema": f" {schema} ", "procedure_code": " 27447\n"}
    smoke_test_df, _ = run_with_crashes(
        lambda: warehouse_setup(spark, awkward, **options), 4, stops=1
    )
    assert_rows_equal(
        smoke_test_df, expected_rows(awkward, expected_sql.WAREHOUSE_SETUP)
    )
    assert "has no procedure" not in caplog.text

    for table in STAR_TABLES:
        name = f"{schema}.{table.name}"
        assert_rows_equal(spark.table(name), tables[table.name])
        assert spark.catalog.getTable(name).description == table.comment
        assert [column.description for column in spark.catalog.listColumns(name)] == [
            f.comment for f in table.fields
        ]
    props = Store.open(spark, schema).properties("dim_patient")
    assert (props["primary_key"], props["foreign_key.assigned_pcp_id"]) == (
        "patient_id",
        "dim_provider.provider_id",
    )
    assert_rows_equal(
        spark.table(f"{schema}.encounters_base"),
        expected_rows(awkward, ENCOUNTERS_BASE),
    )


def test_unknown_headline_procedure_logs_warning(spark, awkward, caplog):
    assert (
        warehouse_setup(spark, awkward, procedure_code="it's not there")
        .first()
        .headline_surgery_los
        is None
    )
    assert "has no procedure" in caplog.text


def test_publish_rejects_null_key_or_missing_column_before_writing(
    spark, tables, schema
):
    patients_df = tables["dim_patient"]
    invalid_cases = {
        "Null primary keys": patients_df.withColumn(
            "patient_id", F.expr("nullif(patient_id, 'PAT3')")
        ),
        "patient_sex": patients_df.drop("patient_sex"),
    }
    for message, invalid_df in invalid_cases.items():
        with pytest.raises(ValueError, match=message):
            star_schema_publish(
                spark, tables.replacing(dim_patient=invalid_df), schema=schema
            )
    assert not spark.catalog.tableExists(f"{schema}.fact_encounters")


@pytest.mark.parametrize("load", [encounter_merge_load, encounter_append_load])
def test_load_rejects_feed_with_type_mismatch(spark, tables, load):
    invalid_df = tables["encounter_feed"].withColumn(
        "total_paid", F.expr("string(total_paid)")
    )
    with pytest.raises(ValueError, match="total_paid"):
        load(spark, tables.replacing(encounter_feed=invalid_df))


def test_merge_is_order_independent_and_idempotent(spark, awkward, tables, schema):
    feed_df = tables["encounter_feed"]
    for predicate in ("change_id >= 5e11", "change_id < 5e11"):
        source = tables.replacing(encounter_feed=feed_df.filter(predicate))
        merged_df, _ = run_with_crashes(
            lambda source=source: encounter_merge_load(spark, source, schema=schema),
            stops=1,
        )
    assert_rows_equal(
        merged_df, expected_rows(awkward, expected_sql.ENCOUNTER_MERGE_LOAD)
    )
    assert_rows_equal(encounter_merge_load(spark, awkward, schema=schema), merged_df)
    assert_rows_equal(
        spark.table(f"{schema}.encounters_merged_quarantine"),
        get_changes_without_key(feed_df),
    )


def test_append_loads_each_day_exactly_once(spark, awkward, tables, schema):
    initial_ledger_df, _ = run_with_crashes(
        lambda: encounter_append_load(
            spark, awkward, schema=schema, through="2026-01-02"
        ),
        2,
        stops=1,
    )
    assert initial_ledger_df.count() == 2
    drop_catalog_entries(spark, schema)
    ledger_df, crash_count = run_with_crashes(
        lambda: encounter_append_load(spark, awkward, schema=schema, days_per_commit=4),
        3,
    )
    assert crash_count == 2
    assert_rows_equal(
        ledger_df, expected_rows(awkward, expected_sql.ENCOUNTER_APPEND_LOAD)
    )

    feed_df = tables["encounter_feed"]
    expected_df = tables.fact.union(
        get_changes_with_key(feed_df).select(*FACT_ENCOUNTERS.columns)
    )
    assert_rows_equal(
        spark.table(f"{schema}.encounters_appended").drop("load_batch"), expected_df
    )
    assert_rows_equal(
        spark.table(f"{schema}.encounters_appended_quarantine").drop("batch_id"),
        get_changes_without_key(feed_df),
    )


@pytest.mark.parametrize(
    "first_part", ["received_at < '2026-01-03 12:00:00'", "change_id > 4e11"]
)
def test_appends_late_rows_for_already_loaded_day(
    spark, awkward, tables, schema, first_part
):
    feed_df = tables["encounter_feed"]
    encounter_append_load(
        spark,
        tables.replacing(encounter_feed=feed_df.filter(first_part).distinct()),
        schema=schema,
    )
    ledger_df = encounter_append_load(spark, tables, schema=schema)
    assert_rows_equal(
        ledger_df, expected_rows(awkward, expected_sql.ENCOUNTER_APPEND_LOAD)
    )
    expected_df = tables.fact.union(
        get_changes_with_key(feed_df).select(*FACT_ENCOUNTERS.columns)
    )
    assert_rows_equal(
        spark.table(f"{schema}.encounters_appended").drop("load_batch"), expected_df
    )


def test_incremental_merge_avoids_target_shuffle_and_rerun_skips_writes(
    spark, awkward, tables, schema
):
    initial_tables = tables.replacing(
        encounter_feed=tables["encounter_feed"].filter("change_id < 5e11")
    )
    with settings(spark, NO_BROADCAST_CONF):
        encounter_merge_load(spark, initial_tables, schema=schema)
        drop_catalog_entries(spark, schema)
        with executed_plans(spark) as plans:
            merged_df = encounter_merge_load(spark, tables, schema=schema)
        with patch.object(Store, "write", side_effect=AssertionError):
            assert_rows_equal(
                encounter_merge_load(spark, tables, schema=schema), merged_df
            )
    assert_rows_equal(
        merged_df, expected_rows(awkward, expected_sql.ENCOUNTER_MERGE_LOAD)
    )
    # Deduplicate scans, since each appears in both the initial and the final plan.
    scans = [
        scan
        for plan in plans
        for scan in set(re.findall(r"encounters_merged\n(Output.*\n.*\n.*)", plan))
    ]
    assert all("Bucketed: true" in scan for scan in scans)
    assert ["total_paid" in scan for scan in scans] == [False, True]


def test_feed_load_does_not_shuffle_or_sort_large_table(spark, awkward, schema):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}), executed_plans(
        spark
    ) as plans:
        stages_df = warehouse_feed_load(spark, awkward, schema=schema)
    assert_rows_equal(
        stages_df, expected_rows(awkward, expected_sql.WAREHOUSE_FEED_LOAD)
    )
    rewrite_plans = [
        plan for plan in plans if "LeftAnti" in plan and "merge_action" in plan
    ]
    assert rewrite_plans and not any(
        re.search(r"\) (Exchange|Sort)\b", plan) for plan in rewrite_plans
    )
    assert all(
        name.endswith(".zstd.parquet")
        for name in spark.table(f"{schema}.fact_encounters").inputFiles()
    )


def test_merge_buckets_table_when_updated_keys_exceed_broadcast_limit(
    spark, awkward, tables, schema
):
    initial_tables = tables.replacing(
        encounter_feed=tables["encounter_feed"].filter("change_id < 5e11")
    )

    def is_bucketed() -> bool:
        return spark.catalog.listColumns(f"{schema}.encounters_merged")[0].isBucket

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        encounter_merge_load(spark, initial_tables, schema=schema)
        assert not is_bucketed()
        with patch.object(merge_load, "BROADCAST_BYTES", 0):
            merged_df = encounter_merge_load(spark, tables, schema=schema)
    assert is_bucketed()
    assert_rows_equal(
        merged_df, expected_rows(awkward, expected_sql.ENCOUNTER_MERGE_LOAD)
    )


def test_total_grain_prunes_dimensions_of_other_grains(spark, awkward, schema):
    warehouse_setup(spark, awkward, schema=schema)
    metrics_df = spark.table(f"{schema}.pcp_continuity_metrics")
    total_df, by_region_df = (
        metrics_df.filter(f"grain = '{grain}'").select("standard_visits")
        for grain in ("total", "region")
    )
    assert "admit_date" not in get_executed_plan(
        total_df
    ) and "region" not in get_executed_plan(total_df)
    assert [
        get_executed_plan(df).count(".fact_encounters[")
        for df in (total_df, by_region_df)
    ] == [1, 1]
    assert_rows_equal(total_df, by_region_df.groupBy().sum())


def test_merge_is_visible_to_other_sessions_through_stored_assets(
    spark, awkward, schema
):
    inputs = {path: path.read_bytes() for path in Path(awkward).iterdir()}
    warehouse_setup(spark, awkward, schema=schema)
    other_session, ratios = spark.newSession(), []
    for _ in range(2):
        ratios += other_session.sql(f"SELECT {schema}.pcp_continuity_ratio()").collect()
        encounter_merge_load(spark, awkward, schema=schema)
    stages = expected_rows(awkward, expected_sql.WAREHOUSE_FEED_LOAD)
    assert_rows_equal(
        spark.createDataFrame(ratios),
        [row[-1:] for row in stages if row[0] != "first_load"],
    )
    columns = other_session.catalog.listColumns(f"{schema}.fact_encounters")
    assert [(col.name, col.description) for col in columns] == [
        (f.name, f.comment) for f in FACT_ENCOUNTERS.fields
    ]
    assert inputs == {path: path.read_bytes() for path in Path(awkward).iterdir()}


def test_publish_replaces_plain_table_without_partial_updates(spark, tables, schema):
    store = Store.open(spark, schema)
    tables["dim_facility"].limit(2).write.saveAsTable(store.qualified("dim_facility"))
    failing_df = tables["dim_provider"].withColumn(
        "npi", F.expr("IF(is_pcp, raise_error('lost'), npi)")
    )
    with pytest.raises(PySparkException):
        publish_star(store, tables.replacing(dim_provider=failing_df))
    assert not store.has("fact_encounters") and store.table("dim_facility").count() == 2
    assert_rows_equal(
        publish_star(store, tables)["dim_facility"], tables["dim_facility"]
    )


def test_mixed_star_assets_reflect_replaced_tables(spark, tables, schema):
    shared_schema = f"{schema}_shared"
    deployed_df = mixed_star_assets_deploy(
        spark, tables, shared_schema=shared_schema, schema=schema
    )
    visits_by_star = dict(deployed_df.groupBy("star").sum("standard_visits").collect())
    external_tables = {
        table.name
        for table in spark.catalog.listTables(schema)
        if table.tableType == "EXTERNAL"
    }
    assert external_tables == {"dim_facility"}

    store = Store.open(spark, schema)
    publish_gold(
        store, store.table("dim_facility").withColumn("region", F.lit("Everywhere"))
    )
    Store.open(spark, shared_schema).publish(
        FACT_ENCOUNTERS, tables.fact.union(tables.fact)
    )
    by_region_df = (
        spark.newSession()
        .table(f"{schema}.pcp_continuity_metrics")
        .filter("grain = 'region'")
    )
    assert_rows_equal(
        by_region_df.select("region", "standard_visits"),
        [("Everywhere", 2 * visits_by_star["own"])],
    )


def test_clustering_writes_files_with_non_overlapping_date_ranges(spark, tables):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        fact_df = publish_star(
            Store.open(spark), tables, cluster_by=["admit_date"]
        ).fact
    assert_rows_equal(fact_df, tables.fact)
    file_stats_df = fact_df.groupBy(F.input_file_name()).agg(
        F.min("admit_date"), F.max("admit_date")
    )
    bounds = [
        day
        for date_range in sorted(row[1:] for row in file_stats_df.collect())
        for day in date_range
    ]
    assert len(bounds) > 2 and bounds == sorted(bounds)
