"""Gold layer: build, validate and report on a user-owned facility dimension."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.facilities.bronze import land_archive, read_bronze
from wardlight.facilities.cleaning import (
    FACILITY_COLUMNS,
    clean,
    conform,
    conform_by_max_region,
)
from wardlight.operators.reconcile import Reconciliation, reconcile
from wardlight.reports.definitions import MIN_ENCOUNTERS, OUTCOMES, READMISSION_RATE
from wardlight.schema import DIM_FACILITY
from wardlight.session import new_scratch_path
from wardlight.sources.csv_landing import with_source_order
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, Tables, open_tables

log = logging.getLogger(__name__)


def facility_medallion_build(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Rebuild ``dim_facility`` in ``schema`` from all landed CSV files through the bronze, silver and gold layers.

    ``landing`` is a directory of CSV files. If omitted, the archived files in ``source`` are landed first.
    """
    landing = landing or land_archive(
        open_tables(spark, source), new_scratch_path(spark, "landing")
    )
    bronze = with_source_order(read_bronze(spark, landing))
    silver = clean(bronze.selectExpr("source_order", *FACILITY_COLUMNS))
    return publish_gold(Store.open(spark, schema), conform(silver, "source_order"))


def facility_medallion_max_region(
    spark: SparkSession, source: Source, *, schema: str | None = None
) -> DataFrame:
    """Rebuild ``dim_facility`` in ``schema`` from the full extract, filling null regions with the city's maximum."""
    silver = clean(open_tables(spark, source)["facilities_raw"])
    return publish_gold(
        Store.open(spark, schema), conform_by_max_region(silver, "record_no")
    )


def gold_facility_readmit_report(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    min_encounters: int = MIN_ENCOUNTERS,
) -> DataFrame:
    """Report readmission rates by region and facility, using a user-owned gold dimension instead of the shared one.

    The full extract contains facilities not yet in the shared dimension, so their encounters are included here.
    """
    tables = open_tables(spark, source)
    if schema and schema == tables.schema:
        raise ValueError(
            "The gold dimension needs a schema of its own, so that the shared tables stay untouched"
        )
    gold = publish_gold(Store.open(spark, schema), build_conformed_extract(tables))
    measures = {
        "encounters": "encounters",
        "readmit_rate_pct": READMISSION_RATE.rounded(1),
    }
    facilities = OUTCOMES.query(
        tables.replacing(dim_facility=gold), ["region", "facility_name"], measures
    )
    return facilities.filter(f"encounters >= {min_encounters:d}")


def reconcile_extract(tables: Tables) -> Reconciliation:
    """Compare the cleaned full extract with the published dimension."""
    return reconcile(
        build_conformed_extract(tables),
        tables["dim_facility"].selectExpr(*FACILITY_COLUMNS),
    )


def facility_reconcile(spark: SparkSession, source: Source) -> DataFrame:
    """Return rows found only in the cleaned extract (``extra``) or only in the published dimension (``missing``).

    The row counts and pass/fail status are logged; :func:`reconcile_extract` returns them.
    """
    comparison = reconcile_extract(open_tables(spark, source))
    log.log(
        logging.INFO if comparison.passed else logging.WARNING,
        "Facility reconciliation %s",
        comparison,
    )
    return comparison.findings.drop("copies")


def publish_gold(store: Store, facilities: DataFrame) -> DataFrame:
    """Replace the documented table ``dim_facility``, but only if the written ids are non-empty and unique."""
    return store.publish(
        DIM_FACILITY, facilities.selectExpr(*FACILITY_COLUMNS), check=_validate_gold
    )


def _validate_gold(facilities: DataFrame) -> None:
    id_counts = facilities.groupBy("facility_id").agg(
        F.expr("count(*) AS size"), F.expr("count(region) AS with_region")
    )
    invalid_id_count, null_region_count = id_counts.selectExpr(
        "count_if(size > 1 OR coalesce(facility_id, '') = '')",
        "count_if(with_region = 0)",
    ).first()
    if invalid_id_count:
        raise ValueError(
            f"{invalid_id_count} facility ids are blank or repeated; dim_facility was not replaced"
        )
    if null_region_count:
        log.warning(
            "%d facilities are left without a region, as no record of their city has one",
            null_region_count,
        )


def build_conformed_extract(tables: Tables) -> DataFrame:
    """Build a clean, deduplicated facility dimension from the full extract."""
    return conform(clean(tables["facilities_raw"]), "record_no").selectExpr(
        *FACILITY_COLUMNS
    )
