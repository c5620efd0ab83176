"""Tests for the facility pipelines using files on disk. All facility records are synthetic and deliberately malformed."""

from __future__ import annotations

import csv
import io
from itertools import product

import pytest

from tests.support import (
    assert_rows_equal,
    write_landing_file,
    expected_rows,
    drop_catalog_entries,
    run_with_crashes,
    settings,
)
from wardlight import Tables
from wardlight.facilities import expected_sql, extract, gold
from wardlight.facilities.bronze import HEADER, facility_bronze_read, read_bronze
from wardlight.facilities.cleaning import FACILITY_COLUMNS
from wardlight.facilities.nightly import facility_nightly_merge
from wardlight.schema import DIM_FACILITY
from wardlight.sources.store import Store
from wardlight.warehouse.publish import publish_star

SMALL_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.files.openCostInBytes": "0",
}
CLEAN_FACILITIES = [
    dict(
        zip(
            FACILITY_COLUMNS,
            (
                f"F{number}",
                f'The "{number}", east\\',
                "Day Unit",
                f"Town {number % 3}",
                "NY",
                "North",
            ),
        )
    )
    for number in range(1, 13)
]


def test_line_numbers_and_order_are_preserved_across_splits(spark, empty, tmp_path):
    lines = [
        "" if line_no % 7 == 0 else f"F{line_no % 5},{line_no},t,c,s,r{line_no}"
        for line_no in range(2, 400)
    ]
    landing = write_landing_file(tmp_path, "a b+c.csv", lines)
    with settings(spark, SMALL_PARTITIONS_CONF):
        bronze_df = facility_bronze_read(spark, empty, landing=landing).select(
            "file_name", "line_no", "facility_name"
        )
        assert_rows_equal(
            bronze_df,
            [
                ("a b+c.csv", line_no, str(line_no))
                for line_no in range(2, 400)
                if line_no % 7
            ],
        )
        names_df = gold.facility_medallion_build(spark, empty, landing=landing).select(
            "facility_name"
        )
        assert_rows_equal(names_df, [(str(line_no),) for line_no in range(394, 399)])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_bronze_readers_match_standard_csv_parsing(spark, empty, tmp_path, quoting):
    cells = [
        "".join(chars)
        for length in range(5)
        for chars in product('a", \\', repeat=length)
    ]
    records = [(cell, "x", cell, cell, "#", cell) for cell in cells]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    landing = write_landing_file(tmp_path, "cells.csv", buffer.getvalue().splitlines())
    expected = [[cell or None for cell in record] for record in records]
    assert_rows_equal(read_bronze(spark, landing).select(*FACILITY_COLUMNS), expected)
    assert_rows_equal(
        facility_bronze_read(spark, empty, landing=landing)
        .filter("has_six_cells")
        .select(*FACILITY_COLUMNS),
        expected,
    )


@pytest.mark.parametrize(
    "job", [facility_bronze_read, gold.facility_medallion_build, facility_nightly_merge]
)
def test_rejects_file_with_mismatched_header(spark, empty, tmp_path, job):
    write_landing_file(tmp_path, "good.csv", ["F1,n,t,c,s,r"])
    write_landing_file(
        tmp_path,
        "swapped.csv",
        ["F1,n,t,s,c,r"],
        header="Facility ID,Facility Name,Type,State,City,Region",
    )
    with pytest.raises(Exception, match="swapped.csv"):
        job(spark, empty, landing=str(tmp_path)).collect()


def test_superseded_record_fills_region_only_under_first_region_rule(spark, folder_of):
    records = [(1, "F1", "Ash", "East"), (2, "F1", "Cove", None), (3, "F2", "Ash", " ")]
    raw_rows = [
        dict(zip(("record_no", "facility_id", "city", "region"), record))
        for record in records
    ]
    folder = folder_of(facilities_raw=raw_rows)
    result = gold.reconcile_extract(Tables.in_folder(spark, folder))
    assert_rows_equal(
        result.findings.select("facility_id", "region"), [("F1", None), ("F2", "East")]
    )
    assert (result.actual_rows, result.expected_rows, result.passed) == (2, 0, False)
    assert_rows_equal(
        gold.facility_medallion_max_region(spark, folder).select("region"),
        [(None,), (None,)],
    )


def test_gold_build_writes_metadata_validates_keys_and_is_idempotent(
    spark, awkward, schema, caplog
):
    first_run_df = gold.facility_medallion_build(spark, awkward, schema=schema)
    assert "without a region" in caplog.text
    gold.facility_medallion_build(spark, awkward, schema=schema)
    store = Store.open(spark, schema)
    with pytest.raises(ValueError, match="blank or repeated"):
        gold.publish_gold(store, first_run_df.union(first_run_df))
    stored_df = store.table("dim_facility")
    assert_rows_equal(stored_df, first_run_df)
    assert [field.metadata["comment"] for field in stored_df.schema] == [
        field.comment for field in DIM_FACILITY.fields
    ]
    assert store.properties("dim_facility")["primary_key"] == "facility_id"


def test_gold_report_does_not_overwrite_shared_dimension(spark, schema):
    with pytest.raises(ValueError, match="schema of its own"):
        gold.gold_facility_readmit_report(
            spark, Tables.in_schema(spark, schema), schema=schema
        )


def test_nightly_merge_resumes_after_each_crash(spark, awkward, schema):
    def run_merge():
        return facility_nightly_merge(spark, awkward, schema=schema, files_per_commit=3)

    merged_df, crash_count = run_with_crashes(run_merge, writes_per_attempt=2)
    assert crash_count == 3
    assert_rows_equal(
        merged_df, expected_rows(awkward, expected_sql.FACILITY_NIGHTLY_MERGE)
    )

    versions = Store.open(spark, schema).versions("dim_facility")
    drop_catalog_entries(spark, schema)
    assert_rows_equal(run_merge(), merged_df)
    assert Store.open(spark, schema).versions("dim_facility") == versions
    assert spark.table(f"{schema}.facility_files_merged").count() == 5


def test_nightly_merge_processes_landing_files_in_arrival_order(
    spark, folder_of, schema, tmp_path
):
    folder = folder_of(dim_facility=CLEAN_FACILITIES[:2])
    write_landing_file(tmp_path, "z.csv", ["F1,first,t,c,s,r"], minute=1)
    facility_nightly_merge(spark, folder, schema=schema, landing=str(tmp_path))
    write_landing_file(
        tmp_path, "m.csv", ["F1,second,t,c,s,r", "F9,new,t,c,s,"], minute=2
    )
    write_landing_file(tmp_path, "a.csv", ["F1,third,t,c,s,"], minute=3)
    merged_df = facility_nightly_merge(
        spark, folder, schema=schema, landing=str(tmp_path)
    )
    expected = [("F1", None, "a.csv"), ("F2", "North", None), ("F9", "r", "m.csv")]
    assert_rows_equal(
        merged_df.select("facility_id", "region", "source_file"), expected
    )


def test_nightly_merge_reprocesses_overwritten_file(spark, folder_of, schema, tmp_path):
    folder = folder_of(dim_facility=CLEAN_FACILITIES[:1])
    for minute, lines in enumerate(
        [["F1,first,t,c,s,r"], ["F1,second,t,c,s,r", "F9,new,t,c,s,r"]]
    ):
        landing = write_landing_file(tmp_path, "facilities_raw.csv", lines, minute)
        merged_df = facility_nightly_merge(
            spark, folder, schema=schema, landing=landing
        )
    assert_rows_equal(
        merged_df.select("facility_id", "facility_name"),
        [("F1", "second"), ("F9", "new")],
    )


def test_nightly_merge_resumes_archive_truncated_mid_file(spark, awkward, schema):
    tables = Tables.in_folder(spark, awkward)
    truncated_df = tables["facility_csv_lines"].filter("line_id < 499980")
    facility_nightly_merge(
        spark, tables.replacing(facility_csv_lines=truncated_df), schema=schema
    )
    merged_df = facility_nightly_merge(spark, tables, schema=schema)
    assert_rows_equal(
        merged_df, expected_rows(awkward, expected_sql.FACILITY_NIGHTLY_MERGE)
    )


def test_nightly_merge_shares_schema_with_published_star(spark, awkward, schema):
    store = Store.open(spark, schema)
    tables = Tables.in_folder(spark, awkward)
    for _ in range(2):
        publish_star(store, tables, only=[DIM_FACILITY])
        merged_df = facility_nightly_merge(spark, awkward, schema=schema)
        assert_rows_equal(
            merged_df, expected_rows(awkward, expected_sql.FACILITY_NIGHTLY_MERGE)
        )
        assert_rows_equal(
            Tables.in_schema(spark, schema).verified(DIM_FACILITY),
            merged_df.drop("source_file"),
        )


def test_staging_overwrites_only_extract_files(spark, awkward, folder_of, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    extract.facility_extract_staging(spark, awkward, landing=str(tmp_path))
    facilities = [
        {**facility, "facility_name": f"two\r\nlines\n{facility['facility_name']}"}
        for facility in CLEAN_FACILITIES
    ]
    folder = folder_of(dim_facility=facilities)
    staged_df = extract.facility_extract_staging(spark, folder, landing=str(tmp_path))
    assert_rows_equal(
        staged_df, expected_rows(folder, expected_sql.FACILITY_EXTRACT_STAGING)
    )

    assert {path.name for path in tmp_path.iterdir() if path.suffix != ".crc"} == {
        "facilities_raw.csv",
        "notes.txt",
    }
    with (tmp_path / "facilities_raw.csv").open(newline="") as file:
        header, *records, last_row = csv.reader(file)
    assert (tuple(header), len(records), last_row) == (HEADER, 13, [])
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_large_extract_spans_files_and_leaves_no_stale_records(
    spark, awkward, folder_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(extract, "RECORDS_PER_FILE", 5)
    for folder in (awkward, folder_of(dim_facility=CLEAN_FACILITIES)):
        staged_df = extract.facility_extract_staging(
            spark, folder, landing=str(tmp_path)
        )
        assert_rows_equal(
            staged_df, expected_rows(folder, expected_sql.FACILITY_EXTRACT_STAGING)
        )
    assert len(list(tmp_path.glob("*.csv"))) == 5


def test_extract_is_published_unless_invalid_or_check_only(
    spark, awkward, folder_of, tmp_path, caplog
):
    clean_folder = folder_of(dim_facility=CLEAN_FACILITIES)
    landing = str(tmp_path)
    assert not extract.facility_extract_round_trip(
        spark, awkward, landing=landing
    ).isEmpty()
    assert "FAIL" in caplog.text
    validation_df = extract.facility_extract_round_trip(
        spark, clean_folder, landing=landing, check_only=True
    )
    assert all(row.restored for row in validation_df.collect())
    assert not any(tmp_path.iterdir())

    extract.facility_extract_round_trip(spark, clean_folder, landing=landing)
    rebuilt_df = gold.facility_medallion_build(spark, clean_folder, landing=landing)
    assert_rows_equal(
        rebuilt_df, [tuple(facility.values()) for facility in CLEAN_FACILITIES]
    )
