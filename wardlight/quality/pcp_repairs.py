"""Repairs for facilities and patients that have no primary care provider (PCP)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.draws import DeterministicRandom
from wardlight.operators.groups import GroupMemberIndex, ensure_flag_per_group
from wardlight.operators.joins import lookup_join
from wardlight.sources.tables import Source, open_tables


def with_pcp_at_every_facility(providers: DataFrame) -> DataFrame:
    """Promote the provider with the lowest id at each facility without a PCP, and flag it in ``promoted``.

    Ids are a prefix followed by digits, so sorting by length first gives numeric order.
    """
    order_by = ["length(provider_id)", "provider_id"]
    return ensure_flag_per_group(
        providers, "primary_facility_id", "is_pcp", "provider_id", order_by
    )


def promote_one_pcp_per_facility(spark: SparkSession, source: Source) -> DataFrame:
    """Return all providers, with one promoted to PCP at each facility that has providers but no PCP."""
    providers = open_tables(spark, source)["dim_provider"]
    return with_pcp_at_every_facility(
        providers.select("provider_id", "primary_facility_id", "is_pcp")
    )


def assign_missing_pcp(
    spark: SparkSession, source: Source, *, seed: int = 42
) -> DataFrame:
    """Propose a PCP at the home facility for each patient whose assigned PCP is null or matches no provider.

    The choice is a hash of the seed and the patient id, so it is deterministic and uniform across candidates.
    ``new_pcp_id`` is null if the facility has no PCP.
    """
    tables = open_tables(spark, source)
    providers = tables["dim_provider"]
    patients = tables["dim_patient"]
    unassigned_df = lookup_join(
        patients,
        providers.selectExpr("provider_id AS assigned_pcp_id"),
        "assigned_pcp_id",
        "left_anti",
    )
    pcp_index = GroupMemberIndex.of(
        providers.filter("is_pcp"), "primary_facility_id", "provider_id"
    )
    offset = DeterministicRandom(seed, "patient_id").below("pcp", "group_size")
    assigned_df = pcp_index.pick(
        pcp_index.with_size(unassigned_df, "home_facility_id"), offset, "new_pcp_id"
    )
    return assigned_df.selectExpr(
        "patient_id",
        "home_facility_id",
        "coalesce(group_size, 0) AS candidates",
        "new_pcp_id",
    )
