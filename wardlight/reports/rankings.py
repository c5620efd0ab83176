"""Facility and provider rankings.

Reports group by name unless they state that they group by id, so entities with the same name are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.numbers import rounded_ratio, tile
from wardlight.operators.groups import top_per_group
from wardlight.operators.ordering import with_rank_stats
from wardlight.plans.measures import mean_over_all_rows
from wardlight.reports.definitions import (
    COMPLICATION_RATE,
    MEAN_CHARGES,
    MEAN_LENGTH_OF_STAY,
    MIN_ENCOUNTERS,
    OUTCOMES,
    READMISSION_RATE,
)
from wardlight.sources.tables import Source, open_tables


def rank_facilities_by_readmit(
    spark: SparkSession,
    source: Source,
    *,
    min_encounters: int = MIN_ENCOUNTERS,
    top: int | None = None,
) -> DataFrame:
    """Rank facilities with at least ``min_encounters`` by descending readmission rate, up to rank ``top`` if set."""
    tables = open_tables(spark, source)
    measures = {
        "readmit_rate_pct": READMISSION_RATE.rounded(1),
        "encounters": "encounters",
    }
    facilities_df = OUTCOMES.query(tables, ["facility_name"], measures).filter(
        f"encounters >= {min_encounters:d}"
    )
    ranked_df = _with_rank(facilities_df, "readmit_rate_pct", tables["dim_facility"])
    return ranked_df if top is None else ranked_df.filter(f"place <= {top:d}")


def rank_facilities_by_complication(
    spark: SparkSession, source: Source, *, min_encounters: int = MIN_ENCOUNTERS
) -> DataFrame:
    """Rank facilities with at least ``min_encounters`` by complication rate, highest first."""
    tables = open_tables(spark, source)
    measures = {
        "complication_rate_pct": COMPLICATION_RATE.rounded(1),
        "encounters": "encounters",
    }
    facilities_df = OUTCOMES.query(tables, ["facility_name"], measures).filter(
        f"encounters >= {min_encounters:d}"
    )
    return _with_rank(facilities_df, "complication_rate_pct", tables["dim_facility"])


def rank_facilities_by_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Rank facilities by mean charges per encounter in whole dollars, highest first."""
    tables = open_tables(spark, source)
    measures = {"avg_charges": MEAN_CHARGES.rounded(0), "encounters": "encounters"}
    facilities_df = OUTCOMES.query(tables, ["facility_name"], measures)
    charges_df = facilities_df.selectExpr(
        "facility_name", "bigint(avg_charges) AS avg_charges", "encounters"
    )
    return _with_rank(charges_df, "avg_charges", tables["dim_facility"])


def rank_providers_by_complication(
    spark: SparkSession, source: Source, *, volume_threshold: int = MIN_ENCOUNTERS
) -> DataFrame:
    """Rank providers by complications per 100 encounters, highest first.

    Only providers with strictly more than ``volume_threshold`` encounters are included.
    """
    tables = open_tables(spark, source)
    measures = {
        "enc": "encounters",
        "comp_rate": mean_over_all_rows("complication_flag").percent().rounded(1),
    }
    providers_df = OUTCOMES.query(tables, ["provider_name"], measures).filter(
        f"enc > {volume_threshold:d}"
    )
    return _with_rank(providers_df, "comp_rate", tables["dim_provider"])


def provider_performance(
    spark: SparkSession, source: Source, *, min_encounters: int = MIN_ENCOUNTERS
) -> DataFrame:
    """Return outcomes by provider name and specialty, with the readmission rate's percentile and quartile.

    Quartile 1 has the lowest rates. Equal rates share a percentile; ties at a quartile boundary are broken
    by name and specialty to keep the result deterministic.
    """
    tables = open_tables(spark, source)
    group_keys = ["provider_name", "specialty"]
    measures = {
        "enc": "encounters",
        "readmit_rate_pct": READMISSION_RATE.rounded(1),
        "comp_rate_pct": COMPLICATION_RATE.rounded(1),
        "avg_los_days": MEAN_LENGTH_OF_STAY.rounded(1),
    }
    providers_df = OUTCOMES.query(
        tables, group_keys, {**measures, "rate": READMISSION_RATE}
    ).filter(f"enc >= {min_encounters:d}")
    return with_rank_stats(
        providers_df, "rate", group_keys, bounded_by=tables["dim_provider"]
    ).selectExpr(
        *group_keys,
        *measures,
        f"{rounded_ratio('rows_below', 'greatest(rows_total - 1, 1)', 2)} AS readmit_pctile",
        f"{tile('position', 'rows_total', 4)} AS readmit_quartile",
    )


def top_providers_by_readmit(
    spark: SparkSession,
    source: Source,
    *,
    top: int = 10,
    min_encounters: int = MIN_ENCOUNTERS,
) -> DataFrame:
    """Return the ``top`` providers by readmission rate, grouped by id, with at least ``min_encounters``."""
    measures = {
        "encounters": "encounters",
        "readmit_rate_pct": READMISSION_RATE.rounded(1),
        "rate": READMISSION_RATE,
    }
    providers_df = OUTCOMES.query(
        open_tables(spark, source), ["provider_id", "provider_name"], measures
    )
    top_df = (
        providers_df.filter(f"encounters >= {min_encounters:d}")
        .orderBy(F.desc("rate"), "provider_id")
        .limit(top)
    )
    rank_expr = "bigint(row_number() OVER (ORDER BY rate DESC, provider_id)) AS place"
    return top_df.selectExpr(
        rank_expr, "provider_name", "encounters", "readmit_rate_pct"
    )


def top_provider_per_facility(
    spark: SparkSession, source: Source, *, min_encounters: int = MIN_ENCOUNTERS
) -> DataFrame:
    """Return the provider with the highest readmission rate at each facility, grouping by id and keeping ties."""
    group_keys = ["facility_id", "provider_id", "facility_name", "provider_name"]
    measures = {
        "encounters": "encounters",
        "readmit_rate_pct": READMISSION_RATE.rounded(1),
        "rate": READMISSION_RATE,
    }
    rates_df = OUTCOMES.query(open_tables(spark, source), group_keys, measures).filter(
        f"encounters >= {min_encounters:d}"
    )
    return top_per_group(rates_df, ["facility_id"], "rate").drop("rate")


def _with_rank(df: DataFrame, score_col: str, dimension_df: DataFrame) -> DataFrame:
    """Add a ``place`` column ranking rows by ``score_col`` descending, nulls last. Ties share a rank."""
    return with_rank_stats(df, score_col, bounded_by=dimension_df).selectExpr(
        *df.columns, "rows_above + 1 AS place"
    )
