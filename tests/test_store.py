"""Tests for atomic table writes and idempotent batch processing."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_rows_equal, drop_catalog_entries
from wardlight.schema import Field, Table
from wardlight.session import (
    materialize,
    releasing_intermediates,
    run_concurrently,
    get_shared_folder,
)
from wardlight.sources import files
from wardlight.sources.batches import AppendTable, UpsertTable
from wardlight.sources.store import Store


@pytest.fixture
def store(spark, schema) -> Store:
    return Store.open(spark, schema)


def test_failed_write_preserves_existing_table(spark, store):
    store.replace("numbers", spark.range(3), "Numbers.")
    with pytest.raises(PySparkException):
        store.replace(
            "numbers",
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('lost')) AS id"),
            "Numbers.",
        )
    assert store.table("numbers").count() == store.latest("numbers").count() == 3


def test_rows_failing_validation_are_not_published(spark, store):
    table = Table("numbers", "Numbers.", ())
    store.publish(table, spark.range(3))
    with pytest.raises(ValueError):
        store.publish(table, spark.range(5), check=Mock(side_effect=ValueError))
    assert store.reopen(table).count() == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    first_df = store.replace("numbers", spark.range(3), "Numbers.")
    second_df = store.replace("numbers", first_df.union(first_df), "Numbers.")
    third_df = store.replace(
        "numbers", second_df.selectExpr("string(id) AS text"), "Other columns."
    )
    assert (first_df.count(), second_df.count(), third_df.columns) == (3, 6, ["text"])


@pytest.mark.parametrize("kind", ["TABLE {} USING parquet", "VIEW {}"])
def test_replace_backs_up_table_created_outside_store(spark, store, kind):
    spark.sql(
        f"CREATE {kind.format(store.qualified('theirs'))} AS SELECT * FROM range(2)"
    )
    store.replace("theirs", store.table("theirs").union(spark.range(3)), "Mine now.")
    (backup,) = spark.catalog.listTables(store.schema, "theirs_replaced_*")
    assert (store.table("theirs").count(), store.table(backup.name).count()) == (5, 2)


def test_undeclared_columns_are_stored_but_not_exposed(spark, store):
    table = Table("numbers", "Numbers.", (Field("id", "bigint", "The number."),))
    assert store.publish(
        table, spark.range(3).selectExpr("id", "-id AS note")
    ).columns == ["id"]
    assert store.latest("numbers").columns == ["id", "note"]


def test_append_is_idempotent_after_catalog_loss(spark, store):
    AppendTable(store, "log", "id bigint", "Log.").append(0, spark.range(2))
    drop_catalog_entries(spark, store.schema)
    log = AppendTable(store, "log", "id bigint", "Log.")
    log.append(0, spark.range(2))
    log.append(1, spark.range(5))
    assert (
        log.read().count(),
        log.read(before=1).count(),
        log.read(start=1).count(),
    ) == (7, 2, 5)


def test_small_upserts_do_not_rewrite_large_table(spark, store):
    def open_table() -> UpsertTable:
        merge_sql = "SELECT id, sum(n) AS n FROM {rows} GROUP BY id"
        return UpsertTable(store, "sums", "id bigint, n bigint", "Sums.", merge_sql)

    sizes = [50_000, 3, 3, 50_000, 3]
    for batch_id, size in enumerate(sizes):
        for _ in range(2):
            open_table().upsert(batch_id, spark.range(size).selectExpr("id", "1L AS n"))
        assert_rows_equal(
            store.table("sums").selectExpr("count(*)", "sum(n)"),
            [(50_000, sum(sizes[: batch_id + 1]))],
        )
    assert list(store.versions("sums_snapshots")) == [0, 4]


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"


def test_store_rejects_default_warehouse_dir_on_cluster():
    default_dir = f"file:{os.path.abspath('spark-warehouse')}"
    mock_spark = Mock(
        **{
            "conf.get.return_value": default_dir,
            "catalog.databaseExists.return_value": False,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        Store.open(mock_spark, "nightly")
    mock_spark.conf.get.return_value = "hdfs:///warehouse"
    assert Store.open(mock_spark, "nightly").schema == "nightly"


def test_cleanup_releases_only_intermediates_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with releasing_intermediates(spark):
        path, *_ = materialize(spark.range(3)).inputFiles()
        assert files.exists(spark, path)
    assert not files.exists(spark, path)
    assert outer_df.count() == 3


def test_cleanup_includes_concurrent_tasks_but_not_unrelated_threads(spark):
    with releasing_intermediates(spark), ThreadPoolExecutor() as pool:
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        unrelated_df = pool.submit(materialize, spark.range(3)).result()
    assert not files.exists(spark, scoped_df.inputFiles()[0])
    assert unrelated_df.count() == 3
