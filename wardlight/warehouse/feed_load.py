"""Incremental feed load into the published warehouse, showing that the deployed SQL assets reflect each load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.continuity import sql_assets
from wardlight.functions.quoting import literal, literals
from wardlight.reports.definitions import ENCOUNTERS_BASE
from wardlight.schema import ENCOUNTER_FEED
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, open_tables
from wardlight.warehouse.merge_load import encounter_merge_load
from wardlight.warehouse.publish import publish_star

FIRST_LOAD_BEFORE = "2026-01-15 12:00:00"


def warehouse_feed_load(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    first_load_before: str = FIRST_LOAD_BEFORE,
) -> DataFrame:
    """Publish the warehouse, merge the feed in two runs, and return the metrics SQL users see at each stage.

    The first run loads the changes received before ``first_load_before``; the second loads the whole feed. Views
    and functions are deployed once, up front. A nightly load only needs to run ``encounter_merge_load`` on the schema.
    """
    tables = open_tables(spark, source)
    store = Store.open(spark, schema)
    feed = tables.verified(ENCOUNTER_FEED)
    published_tables = publish_star(store, tables)
    assets = sql_assets.deploy(published_tables)
    metrics_sql = f"""
        SELECT (SELECT count(*) FROM {store.qualified("fact_encounters")}), base_encounters, readmit_rate_pct,
               (SELECT standard_visits FROM {assets["pcp_continuity_metrics"]} WHERE grain = 'total'),
               {assets["pcp_continuity_ratio"]}()
        FROM (
            SELECT count(*) AS base_encounters, avg(readmit_pct) AS readmit_rate_pct
            FROM {ENCOUNTERS_BASE.create_view(published_tables)}
        )
    """
    metrics_by_stage = {"published": spark.sql(metrics_sql).first()}
    loads = {
        "first_load": feed.filter(
            f"received_at < TIMESTAMP_NTZ {literal(first_load_before)}"
        ),
        "second_load": feed,
    }
    for stage, changes in loads.items():
        encounter_merge_load(
            spark, tables.replacing(encounter_feed=changes), schema=store.schema
        )
        metrics_by_stage[stage] = spark.sql(metrics_sql).first()
    return spark.sql(f"""
        SELECT stage, bigint(encounters), bigint(base_encounters), double(readmit_rate_pct),
               bigint(standard_visits), double(continuity_ratio)
        FROM VALUES {", ".join(f"({literals([stage, *row])})" for stage, row in metrics_by_stage.items())}
            AS stages (stage, encounters, base_encounters, readmit_rate_pct, standard_visits, continuity_ratio)
    """)
