"""SQL views and functions that expose PCP continuity metrics.

For a catalog source, the assets are persisted in its schema; for a directory source, they are session-scoped.
Spark 4.1 does not support schema-qualified table function calls, so persistent ones need a ``USE`` first.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wardlight.continuity.definitions import (
    DEFAULT_END,
    DEFAULT_START,
    ENCOUNTERS_ENRICHED,
    PATIENT_VISITS,
    PCP_CONTINUITY,
    STANDARD_VISITS,
)
from wardlight.functions.quoting import literal, literals
from wardlight.plans.datasets import Dataset, create
from wardlight.plans.measures import final_measures_sql, partial_aggregates_sql
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, Tables, open_tables

_WINDOW_PARAMETERS = f"""
    p_start STRING DEFAULT '{DEFAULT_START}' COMMENT 'First admission date, as YYYY-MM-DD',
    p_end STRING DEFAULT '{DEFAULT_END}' COMMENT 'Last admission date, as YYYY-MM-DD'
"""
_DATE_RANGE_PREDICATE = "admit_date BETWEEN to_date(p_start) AND to_date(p_end)"


def create_ratio_function(tables: Tables) -> str:
    """Create ``pcp_continuity_ratio(p_start, p_end, p_facility)`` and return its SQL name."""
    comment = "The share of standard visits that the patient's PCP attended, from 0 to 1; null without visits."
    return _create_scalar_function(
        tables,
        "pcp_continuity_ratio",
        comment,
        PATIENT_VISITS,
        "continuity_ratio",
        "DOUBLE",
    )


def create_count_function(tables: Tables) -> str:
    """Create ``standard_visit_count(p_start, p_end, p_facility)`` and return its SQL name."""
    comment = "The number of standard visits, those of unknown patients included."
    return _create_scalar_function(
        tables,
        "standard_visit_count",
        comment,
        STANDARD_VISITS,
        "standard_visits",
        "BIGINT",
    )


def create_provider_function(tables: Tables) -> str:
    """Create the table function ``pcp_continuity_by_provider(p_start, p_end)`` and return its SQL name."""
    comment = "PCP continuity of the standard visits that each provider attended."
    group_columns = {
        "attending_provider_id": "provider_id",
        "provider_name": "provider_name",
        "primary_facility_id": "primary_facility_id",
    }
    return _create_provider_table_function(
        tables, "pcp_continuity_by_provider", comment, group_columns
    )


def deploy(tables: Tables) -> dict[str, str]:
    """Create or replace the five shared assets, and return the SQL name of each."""
    return {
        "encounters_enriched": ENCOUNTERS_ENRICHED.create_view(tables),
        "pcp_continuity_metrics": PCP_CONTINUITY.create_view(tables),
        "pcp_continuity_ratio": create_ratio_function(tables),
        "standard_visit_count": create_count_function(tables),
        "pcp_continuity_by_provider": create_provider_function(tables),
    }


def continuity_assets_deploy(spark: SparkSession, source: Source) -> DataFrame:
    """Deploy the shared assets, then smoke test each by name and return its overall metrics.

    The results match unless some foreign keys are unmatched or some dates fall outside the default range.
    """
    smoke_test = """
        SELECT 'encounters_enriched' AS asset, count(*) AS standard_visits,
               try_divide(count_if(is_pcp_match), count(*)) AS continuity_ratio
        FROM {encounters_enriched} WHERE is_standard
        UNION ALL
        SELECT 'pcp_continuity_metrics', standard_visits, continuity_ratio
        FROM {pcp_continuity_metrics} WHERE grain = 'total'
        UNION ALL
        SELECT 'pcp_continuity_ratio', NULL, {pcp_continuity_ratio}()
        UNION ALL
        SELECT 'standard_visit_count', {standard_visit_count}(), NULL
        UNION ALL
        SELECT 'pcp_continuity_by_provider', coalesce(sum(standard_visits), 0),
               try_divide(sum(matched_visits), sum(standard_visits))
        FROM pcp_continuity_by_provider()
    """
    tables = open_tables(spark, source)
    return _query_in_schema(spark, tables.schema, smoke_test.format(**deploy(tables)))


def encounters_enriched(spark: SparkSession, source: Source) -> DataFrame:
    """Create the curated view of encounters with a PCP-match flag, and return its rows."""
    return spark.table(ENCOUNTERS_ENRICHED.create_view(open_tables(spark, source)))


def continuity_by_provider(
    spark: SparkSession,
    source: Source,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
) -> DataFrame:
    """Return PCP continuity per attending provider for a date range, using the shared table function."""
    tables = open_tables(spark, source)
    create_provider_function(tables)
    return _query_in_schema(
        spark,
        tables.schema,
        f"SELECT * FROM pcp_continuity_by_provider({literals([start, end])})",
    )


def continuity_by_provider_name(
    spark: SparkSession,
    source: Source,
    *,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    schema: str | None = None,
) -> DataFrame:
    """Return continuity grouped by provider name, combining providers who share a name.

    This creates a separate table function, ``pcp_continuity_by_provider_name``, which can be persisted in the
    user's ``schema``. The shared assets are not modified.
    """
    tables = open_tables(spark, source)
    target_schema = Store.open(spark, schema).schema if schema else tables.schema
    comment = "PCP continuity of the standard visits attended under each provider name."
    name = "pcp_continuity_by_provider_name"
    group_columns = {"provider_name": "provider_name"}
    _create_provider_table_function(tables, name, comment, group_columns, target_schema)
    return _query_in_schema(
        spark, target_schema, f"SELECT * FROM {name}({literals([start, end])})"
    )


def _query_in_schema(spark: SparkSession, schema: str | None, query: str) -> DataFrame:
    """Resolve ``query``, temporarily switching the current schema to ``schema`` if provided."""
    if schema is None:
        return spark.sql(query)
    original_schema = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(schema)
    try:
        return spark.sql(query)
    finally:
        spark.catalog.setCurrentDatabase(original_schema)


def _create_scalar_function(
    tables: Tables,
    name: str,
    comment: str,
    dataset: Dataset,
    measure: str,
    return_type: str,
) -> str:
    """Create a scalar function for one measure over a date range, for one facility or the whole network.

    The two cases use separate branches with equality predicates instead of ``p_facility IS NULL OR ...``. With a
    constant argument, Spark prunes the unused branch and pushes the filters down to the scan. With a column
    argument it can use an equi-join, whereas the ``OR`` would compare every visit with every facility.
    """
    measures = PCP_CONTINUITY.choose([measure])
    visits = dataset.relation(tables, name)
    partial_aggregates = partial_aggregates_sql(measures)
    definition = f"""
        ({_WINDOW_PARAMETERS}, p_facility STRING DEFAULT NULL COMMENT 'A facility_id, or null for all')
        RETURNS {return_type}
        COMMENT {literal(comment)}
        RETURN (
            SELECT {final_measures_sql(measures)}
            FROM (
                SELECT true AS whole_network, '' AS facility_id, admit_date, {partial_aggregates}
                FROM {visits} GROUP BY admit_date
                UNION ALL
                SELECT false, facility_id, admit_date, {partial_aggregates}
                FROM {visits} GROUP BY facility_id, admit_date
            )
            WHERE whole_network = (p_facility IS NULL) AND facility_id = coalesce(p_facility, '') AND {_DATE_RANGE_PREDICATE}
        )
    """
    return create(tables, "FUNCTION", name, definition)


def _create_provider_table_function(
    tables: Tables,
    name: str,
    comment: str,
    group_columns: Mapping[str, str],
    target_schema: str | None = None,
) -> str:
    """Create a table function for the measures by ``dim_provider`` columns, pre-aggregating before the join."""
    if tables.schema:
        providers = tables.sql_name("dim_provider")
        # An existing temporary function with the same name would shadow the persistent one.
        tables.spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
    else:
        providers = f"_{name}_providers"
        tables["dim_provider"].createOrReplaceTempView(providers)
    columns_ddl = ", ".join(f"{alias} STRING" for alias in group_columns)
    definition = f"""
        ({_WINDOW_PARAMETERS})
        RETURNS TABLE ({columns_ddl}, standard_visits BIGINT, matched_visits BIGINT, continuity_ratio DOUBLE)
        COMMENT {literal(comment)}
        RETURN
            SELECT {", ".join(group_columns.values())}, {final_measures_sql(PCP_CONTINUITY.measures)}
            FROM (
                SELECT provider_id, {partial_aggregates_sql(PCP_CONTINUITY.measures)}
                FROM {PATIENT_VISITS.relation(tables, name)}
                WHERE {_DATE_RANGE_PREDICATE}
                GROUP BY provider_id
            )
            JOIN {providers} USING (provider_id)
            GROUP BY {", ".join(group_columns.values())}
    """
    return create(tables, "FUNCTION", name, definition, target_schema)
