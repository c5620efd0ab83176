"""Publish the star schema and set up the warehouse assets that depend on it."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.continuity import sql_assets
from wardlight.functions.numbers import rounded_ratio
from wardlight.functions.quoting import literal
from wardlight.operators.joins import ROW_INDEX, with_row_index
from wardlight.plans.roles import with_unknown_keys
from wardlight.quality.key_audits import audit_primary_keys
from wardlight.reports.definitions import ENCOUNTERS_BASE
from wardlight.schema import FACT_ENCOUNTERS, KNEE_REPLACEMENT, STAR_TABLES
from wardlight.session import run_concurrently
from wardlight.sources import files
from wardlight.sources.store import FOREIGN_KEY, PRIMARY_KEY, Store
from wardlight.sources.tables import Source, Tables, open_tables, table_path

log = logging.getLogger(__name__)


def publish_star(
    store: Store,
    tables: Tables,
    cluster_by: Sequence[str] = (),
    only: Sequence[Table] = STAR_TABLES,
) -> Tables:
    """Overwrite the star schema tables in ``store``, with comments and declared keys, and return them.

    All seven tables are published unless ``only`` selects a subset. Nothing is written if a table's columns differ
    from its declared schema or it has a null primary key, and readers see none of the new tables until all are
    written. Duplicate primary keys and orphaned foreign keys are published unchanged.

    Encounters keep their input order unless ``cluster_by`` specifies columns, such as ``admit_date``. Clustering
    costs one shuffle but lets filters on those columns skip nearly all files.
    """
    validated_dfs = dict(
        zip(
            only,
            run_concurrently(
                store.spark, (partial(tables.verified, table) for table in only)
            ),
        )
    )
    null_key_dfs = (
        df.filter(f"{table.key} IS NULL").selectExpr(f"'{table.name}'")
        for table, df in validated_dfs.items()
    )
    if invalid_tables := reduce(DataFrame.union, null_key_dfs).distinct().collect():
        raise ValueError(
            f"Null primary keys in {sorted(name for (name,) in invalid_tables)}; nothing was published"
        )
    if cluster_by:
        # The tie-breaker columns let rows with a skewed clustering value span multiple files.
        encounters_df = with_row_index(validated_dfs[FACT_ENCOUNTERS])
        tie_breaker_columns = [
            name
            for name in (FACT_ENCOUNTERS.key, ROW_INDEX)
            if name in encounters_df.columns
        ]
        validated_dfs[FACT_ENCOUNTERS] = encounters_df.orderBy(
            *cluster_by, *tie_breaker_columns
        ).drop(ROW_INDEX)
    staged_folders = run_concurrently(
        store.spark,
        (partial(store.stage, table, df) for table, df in validated_dfs.items()),
    )
    register_tasks = (
        partial(store.register, table, folder, validated_dfs[table])
        for table, folder in zip(only, staged_folders)
    )
    run_concurrently(store.spark, register_tasks)
    return Tables.in_schema(store.spark, store.schema)


def register_star(
    spark: SparkSession, folder: str, schema: str | None = None
) -> Tables:
    """Register the star schema tables from ``folder`` in the catalog, with comments and keys, without copying data.

    This is a cheap way to create persistent views and SQL functions over tables that are too large to publish.
    """
    store = Store.open(spark, schema)
    tables = Tables.in_folder(spark, folder)
    run_concurrently(spark, (partial(tables.verified, table) for table in STAR_TABLES))
    location = files.qualify_path(spark, folder)
    run_concurrently(
        spark,
        (
            partial(store.register, table, table_path(location, table.name))
            for table in STAR_TABLES
        ),
    )
    return Tables.in_schema(spark, store.schema)


def star_schema_publish(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Publish the star schema tables to ``schema`` and return a summary row for each published table.

    ``orphan_rows`` counts the rows with at least one non-null foreign key that has no match in the referenced table.
    """
    store = Store.open(spark, schema)
    published = publish_star(store, open_tables(spark, source), cluster_by)

    audit_dfs = [
        audit_primary_keys(spark, published).selectExpr(
            "table_name", "0 AS row", "1 AS repeat", "0 AS orphan"
        )
    ]
    for table in STAR_TABLES:
        flagged_df = with_unknown_keys(published, published[table.name], table)
        audit_dfs.append(
            flagged_df.selectExpr(
                f"'{table.name}'", "1", "0", "int(unknown_keys != '')"
            )
        )
    counts_df = (
        reduce(DataFrame.union, audit_dfs)
        .groupBy("table_name")
        .agg(
            F.expr("sum(row) AS rows"),
            F.expr("sum(repeat) AS repeats"),
            F.expr("sum(orphan) AS orphans"),
        )
    )
    return (
        _catalog_entries(store)
        .join(counts_df, "table_name", "left")
        .selectExpr(
            "table_name",
            "primary_key",
            "coalesce(rows, 0) AS row_count",
            "column_count",
            "commented_columns",
            "foreign_keys",
            "coalesce(repeats, 0) AS repeated_keys",
            "coalesce(orphans, 0) AS orphan_rows",
        )
    )


def warehouse_setup(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    procedure_code: str = KNEE_REPLACEMENT,
) -> DataFrame:
    """Set up the shared warehouse in ``schema`` and return a single row of smoke test metrics.

    Publishes the star schema, deploys the continuity assets and creates the dashboard's base view. Every step
    is idempotent, so an interrupted setup can be rerun. ``procedure_code`` identifies the headline
    surgery whose mean length of stay the smoke test reports.
    """
    store = Store.open(spark, schema.strip() if schema else None)
    code = procedure_code.strip()
    published = publish_star(store, open_tables(spark, source))
    if published["dim_procedure"].filter(f"procedure_code = {literal(code)}").isEmpty():
        log.warning(
            "dim_procedure has no procedure %r, so reports on the headline surgery may be empty",
            code,
        )
    assets = sql_assets.deploy(published)
    ENCOUNTERS_BASE.create_view(published)

    fact_table = store.qualified("fact_encounters")
    stay_column = "length_of_stay_days"
    return spark.sql(f"""
        SELECT
            (SELECT count(*) FROM {fact_table}) AS encounters,
            (SELECT count(*) FROM {store.qualified("dim_provider")}) AS providers,
            (SELECT {rounded_ratio("100 * matched_visits", "standard_visits", 1)}
             FROM {assets["pcp_continuity_metrics"]} WHERE grain = 'total') AS pcp_continuity_pct,
            (SELECT {rounded_ratio(f"sum({stay_column})", f"count({stay_column})", 2)}
             FROM {fact_table} WHERE primary_procedure_code = {literal(code)}) AS headline_surgery_los
    """)


def _catalog_entries(store: Store) -> DataFrame:
    """Return the catalog metadata for each star schema table."""
    entries = []
    for table in STAR_TABLES:
        properties, fields = (
            store.properties(table.name),
            store.table(table.name).schema.fields,
        )
        commented_column_count = sum(
            bool(field.metadata.get("comment")) for field in fields
        )
        foreign_key_count = sum(name.startswith(FOREIGN_KEY) for name in properties)
        entries.append(
            f"('{table.name}', '{properties[PRIMARY_KEY]}', {len(fields)}, {commented_column_count}, {foreign_key_count})"
        )
    columns = "table_name, primary_key, column_count, commented_columns, foreign_keys"
    return store.spark.sql(
        f"SELECT * FROM VALUES {', '.join(entries)} AS entries ({columns})"
    )
