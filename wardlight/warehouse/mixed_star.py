"""Continuity assets for SQL users who combine their own facility dimension with the shared star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlight.continuity import sql_assets
from wardlight.facilities.gold import build_conformed_extract, publish_gold
from wardlight.schema import (
    DIM_FACILITY,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_VISIT_TYPE,
    FACT_ENCOUNTERS,
)
from wardlight.session import run_concurrently
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, open_tables
from wardlight.warehouse.publish import publish_star

CONTINUITY_TABLES = (
    FACT_ENCOUNTERS,
    DIM_PATIENT,
    DIM_PROVIDER,
    DIM_FACILITY,
    DIM_VISIT_TYPE,
)


def mixed_star_assets_deploy(
    spark: SparkSession,
    source: Source,
    *,
    shared_schema: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Deploy the continuity assets over the shared star schema, and again in ``schema`` with the user's facilities.

    The user's ``dim_facility`` is the cleaned full extract. The assets in ``schema`` reference all tables by name, so
    they copy no data and pick up any table that is replaced. Returns continuity by region for each ``star``, queried
    from the two metrics views in a new session, as another user would see it.
    """
    if schema and shared_schema and schema.lower() == shared_schema.lower():
        raise ValueError(
            "One's own dimension needs a schema of its own, so that the shared tables stay untouched"
        )
    tables = open_tables(spark, source)
    shared_store = Store.open(spark, shared_schema)
    user_store = Store.open(spark, schema)
    shared_tables, _ = run_concurrently(
        spark,
        [
            partial(publish_star, shared_store, tables, only=CONTINUITY_TABLES),
            lambda: publish_gold(user_store, build_conformed_extract(tables)),
        ],
    )
    star_schemas = {
        "shared": shared_tables,
        "own": shared_tables.with_own(user_store.schema, DIM_FACILITY.name),
    }
    region_queries = (
        f"SELECT '{name}' AS star, region, standard_visits, matched_visits, continuity_ratio"
        f" FROM {sql_assets.deploy(star_tables)['pcp_continuity_metrics']} WHERE grain = 'region'"
        for name, star_tables in star_schemas.items()
    )
    return spark.newSession().sql(" UNION ALL ".join(region_queries))
