"""Tests that streaming results match batch results regardless of micro-batch boundaries and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import generate_edge_case_rows
from tests.support import (
    assert_rows_equal,
    write_landing_file,
    expected_rows,
    drop_catalog_entries,
    run_with_crashes,
    write_table,
)
from wardlight import Tables
from wardlight.sources.feed import get_changes_without_key
from wardlight.streaming import expected_sql
from wardlight.streaming.encounters import continuity_stream, encounter_upsert_stream
from wardlight.streaming.facilities import facility_landing_stream
from wardlight.streaming.feed_checks import feed_arrival_stream, feed_validation_stream

FEED_STREAMS = [
    encounter_upsert_stream,
    continuity_stream,
    feed_arrival_stream,
    feed_validation_stream,
]


def expected_batch_rows(folder: str, stream) -> list[tuple]:
    return expected_rows(folder, getattr(expected_sql, stream.__name__.upper()))


@pytest.mark.parametrize("stream", [*FEED_STREAMS, facility_landing_stream])
def test_stream_is_exactly_once_with_crash_after_every_write(
    spark, awkward, schema, stream
):
    result_df, crash_count = run_with_crashes(
        lambda: stream(spark, awkward, schema=schema)
    )
    assert crash_count >= 3
    assert_rows_equal(result_df, expected_batch_rows(awkward, stream))

    feed_df = Tables.in_folder(spark, awkward)["encounter_feed"]
    if stream is encounter_upsert_stream:
        assert_rows_equal(
            spark.table(f"{schema}.encounters_current_quarantine").drop("batch_id"),
            get_changes_without_key(feed_df),
        )
    if stream is feed_validation_stream:
        valid_df = spark.table(f"{schema}.feed_accepted")
        invalid_df = spark.table(f"{schema}.feed_quarantine")
        assert_rows_equal(
            valid_df.select(feed_df.columns).union(invalid_df.select(feed_df.columns)),
            feed_df.distinct(),
        )


@pytest.mark.parametrize("stream", FEED_STREAMS)
def test_stream_matches_batch_result_after_each_delivery(
    spark, awkward, folder_of, schema, tmp_path, stream
):
    rows = generate_edge_case_rows()
    feed = rows["encounter_feed"]
    for start, end in [(0, 0), (0, 400), (400, len(feed))]:
        if end:
            write_table(tmp_path / f"{end}.parquet", "encounter_feed", feed[start:end])
        result_df = stream(spark, awkward, schema=schema, landing=str(tmp_path))
        assert_rows_equal(
            result_df,
            expected_batch_rows(
                folder_of(**{**rows, "encounter_feed": feed[:end]}), stream
            ),
        )
        drop_catalog_entries(spark, schema)


@pytest.mark.parametrize("stream", FEED_STREAMS)
def test_replay_processes_late_and_redelivered_changes(spark, awkward, schema, stream):
    tables = Tables.in_folder(spark, awkward)
    distinct_newer_changes_df = (
        tables["encounter_feed"].filter("change_id > 4e11").distinct()
    )
    stream(
        spark,
        tables.replacing(encounter_feed=distinct_newer_changes_df),
        schema=schema,
        batches=1,
    )
    assert_rows_equal(
        stream(spark, awkward, schema=schema, batches=1),
        expected_batch_rows(awkward, stream),
    )


def test_late_file_is_counted_without_overwriting_newer_record(
    spark, empty, schema, tmp_path
):
    # Both records are synthetic.
    write_landing_file(tmp_path, "new.csv", ["F1,new,t,c,s,"], minute=60 * 24 * 30)
    facility_landing_stream(spark, empty, schema=schema, landing=str(tmp_path))
    write_landing_file(tmp_path, "old.csv", [" F1 ,old,t,c,s,r"])
    silver_df = facility_landing_stream(
        spark, empty, schema=schema, landing=str(tmp_path)
    )
    assert_rows_equal(silver_df, [("F1", "new", "T", "c", "S", None, "new.csv", 2)])


def test_processing_time_trigger_ingests_files_until_stopped(
    spark, empty, schema, tmp_path
):
    # Both records are synthetic.
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(
            facility_landing_stream,
            spark,
            empty,
            schema=schema,
            landing=str(tmp_path),
            every="1 second",
        )
        while not (spark.streams.active or job.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for file_num in (1, 2):
                write_landing_file(
                    tmp_path, ".incoming", [f"F{file_num},n,t,c,s,r"], minute=file_num
                )
                (tmp_path / ".incoming").rename(tmp_path / f"{file_num}.csv")
                # The first call may return based on a directory listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
                assert spark.table(f"{schema}.facilities_silver").count() == file_num
        finally:
            query.stop()
    assert job.result().count() == 2
