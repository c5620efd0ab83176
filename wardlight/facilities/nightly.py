"""Incremental upsert of nightly directory files into the facility dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.facilities.bronze import land_archive, read_bronze
from wardlight.facilities.cleaning import FACILITY_COLUMNS, clean, conform
from wardlight.functions.quoting import literal, literals
from wardlight.operators.groups import latest_per_key
from wardlight.schema import DIM_FACILITY, Field, Table
from wardlight.sources.batches import AppendTable
from wardlight.sources.csv_landing import with_source_order, list_landed_files
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, open_tables

# A second catalog entry backed by the dimension's data files, so the two tables always stay in sync.
LINEAGE_TABLE = Table(
    "dim_facility_origins",
    "Where each row of dim_facility came from.",
    (
        DIM_FACILITY.fields[0],
        Field(
            "source_file",
            "string",
            "The file that last changed the row; null if none has.",
        ),
        Field("arrival", "bigint", "Where that record stands in the order of landing."),
    ),
)
_NULL_LINEAGE_COLUMNS = ("string(NULL) AS source_file", "bigint(NULL) AS arrival")


def facility_nightly_merge(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    landing: str | None = None,
    files_per_commit: int = 50,
) -> DataFrame:
    """Upsert unprocessed landing files into ``dim_facility`` in ``schema`` and return the table with lineage.

    The table is initialized from the dimension in ``source``. Existing ids are updated and new ids are inserted;
    rows are never deleted. A backlog is merged in arrival order, ``files_per_commit`` files at a time. Missing
    regions are imputed only from the record's own file, so the result does not depend on how files are batched.

    Files are identified by name and arrival, so an overwritten file is reprocessed. They are marked as processed
    after the table is committed. If the job fails between those steps they are merged again, which is safe because
    the merge is idempotent. If another job has replaced the table, all files are merged into the new table.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    landing = landing or land_archive(tables, store.folder("landing"))
    merge_log = AppendTable(
        store,
        "facility_files_merged",
        "arrival bigint, file_name string",
        "Files merged, by version of dim_facility.",
    )
    if not store.versions(DIM_FACILITY.name):
        store.stage(DIM_FACILITY, tables["dim_facility"].selectExpr(*FACILITY_COLUMNS))
    versions = store.versions(DIM_FACILITY.name)
    version = max(versions)
    base_version = _find_base_version(spark, versions, merge_log)
    dimension_df = _publish_version(store, versions[version])

    def get_pending_files() -> list:
        pending_df = list_landed_files(spark, landing).join(
            merge_log.read(start=base_version), ["arrival", "file_name"], "left_anti"
        )
        return pending_df.orderBy("arrival", "file_name").take(files_per_commit)

    while pending_files := get_pending_files():
        bronze_df = read_bronze(spark, landing).filter(
            f"file_name IN ({literals(name for _, name in pending_files)})"
        )
        version += 1
        dimension_df = _publish_version(
            store,
            store.stage(
                DIM_FACILITY, _upsert_records(dimension_df, bronze_df), version=version
            ),
        )
        log_entries = ", ".join(
            f"({arrival}L, {literal(name)})" for arrival, name in pending_files
        )
        merge_log.append(
            version,
            spark.sql(
                f"SELECT * FROM VALUES {log_entries} AS files (arrival, file_name)"
            ),
        )
    return dimension_df.drop("arrival")


def _find_base_version(
    spark: SparkSession, versions: dict[int, str], merge_log: AppendTable
) -> int:
    """Return the latest dimension version that was not produced by a merge."""
    unlogged_versions = sorted(versions.keys() - merge_log.batches.keys(), reverse=True)
    return next(
        (
            version
            for version in unlogged_versions
            if "arrival" not in spark.read.parquet(versions[version]).columns
        ),
        0,
    )


def _publish_version(store: Store, version_path: str) -> DataFrame:
    """Register a dimension version in the catalog and return it with its lineage columns."""
    df = store.spark.read.parquet(version_path)
    df = (
        df
        if "arrival" in df.columns
        else df.selectExpr(*FACILITY_COLUMNS, *_NULL_LINEAGE_COLUMNS)
    )
    store.register(DIM_FACILITY, version_path, df)
    store.register(LINEAGE_TABLE, version_path, df)
    return df


def _upsert_records(dimension_df: DataFrame, bronze_df: DataFrame) -> DataFrame:
    silver_df = clean(
        with_source_order(bronze_df).selectExpr(
            "source_order", "file_name AS source_file", "arrival", *FACILITY_COLUMNS
        )
    )
    updates_df = conform(
        silver_df, "source_order", siblings=["source_file", "city"]
    ).selectExpr(*dimension_df.columns, "true")
    combined_df = dimension_df.selectExpr("*", "false AS is_new").union(updates_df)
    return latest_per_key(
        combined_df, "facility_id", "struct(arrival, source_file, is_new)"
    ).drop("is_new")
