"""Identify informal teams of providers who cover one another's patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.continuity.definitions import PATIENT_VISITS
from wardlight.operators.components import find_connected_components
from wardlight.operators.joins import lookup_join
from wardlight.session import materialize
from wardlight.sources.tables import Source, Tables, open_tables


def care_team_groups(
    spark: SparkSession, source: Source, *, min_cover_visits: int = 10
) -> DataFrame:
    """Return each provider's team, team size and number of directly linked colleagues.

    A cover visit is a standard visit where a provider sees another provider's patient. Two providers with at
    least ``min_cover_visits`` between them share an edge. A team is a connected component, identified by its
    smallest provider id. Low continuity within a team reflects cross-coverage rather than a lack of care.
    """
    tables = open_tables(spark, source)
    edges = materialize(_build_provider_edges(tables, min_cover_visits))
    components = find_connected_components(edges).toDF("provider_id", "root")
    team_sizes = components.groupBy(F.expr("root AS team_id")).agg(
        F.expr("count(*) + 1 AS team_size")
    )
    degrees = (
        edges.selectExpr("explode(array(one, other)) AS provider_id")
        .groupBy("provider_id")
        .count()
    )
    members = (
        tables["dim_provider"]
        .join(components, "provider_id", "left")
        .join(degrees, "provider_id", "left")
        .selectExpr(
            "provider_id",
            "coalesce(root, provider_id) AS team_id",
            "coalesce(count, 0) AS links",
        )
    )
    members_with_size = lookup_join(
        members, team_sizes, "team_id", "left", spread_by="provider_id"
    )
    return members_with_size.selectExpr(
        "provider_id", "team_id", "coalesce(team_size, 1) AS team_size", "links"
    )


def _build_provider_edges(tables: Tables, min_cover_visits: int) -> DataFrame:
    """Return the edges between providers in ``dim_provider``. Only pairs that share a visit are generated."""
    pair_exprs = (
        "least(provider_id, assigned_pcp_id) AS one",
        "greatest(provider_id, assigned_pcp_id) AS other",
    )
    visits = (
        PATIENT_VISITS.rows(tables).filter("NOT is_pcp_match").selectExpr(*pair_exprs)
    )
    pairs = materialize(
        visits.groupBy("one", "other")
        .count()
        .filter(f"count >= {min_cover_visits:d}")
        .drop("count")
    )
    edges = pairs
    for endpoint in pairs.columns:
        known_providers = tables["dim_provider"].selectExpr(
            f"provider_id AS {endpoint}"
        )
        edges = lookup_join(
            edges, known_providers, endpoint, "left_semi", keys_from=pairs
        )
    return edges
