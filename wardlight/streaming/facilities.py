"""Streaming ingestion of facility CSV files from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.facilities.bronze import HEADER, read_bronze
from wardlight.facilities.cleaning import FACILITY_COLUMNS, clean
from wardlight.schema import DIM_FACILITY
from wardlight.sources.batches import UpsertTable
from wardlight.sources.csv_landing import (
    SOURCE_ORDER_TYPE,
    with_source_order,
    land_lines,
)
from wardlight.sources.store import Store
from wardlight.sources.tables import Source, open_tables
from wardlight.streaming.runner import REPLAY_BATCHES, SOURCE_OPTIONS, run_stream

_COLUMNS = f"{DIM_FACILITY.ddl}, source_order {SOURCE_ORDER_TYPE}, records_seen bigint"
_LATEST_RECORD = f"""
    SELECT latest.*, records_seen
    FROM (
        SELECT max_by(struct({", ".join(FACILITY_COLUMNS)}, source_order), source_order) AS latest,
               sum(records_seen) AS records_seen
        FROM {{rows}}
        GROUP BY facility_id
    )
"""


def facility_landing_stream(
    spark: SparkSession,
    source: Source,
    *,
    schema: str | None = None,
    landing: str | None = None,
    waves: int = REPLAY_BATCHES,
    every: str | None = None,
) -> DataFrame:
    """Upsert each facility's latest cleaned record into ``facilities_silver`` and return the table.

    ``landing`` is the folder in which CSV files arrive. If omitted, the archived files of ``source`` are replayed
    in ``waves`` groups; the stream resumes after each group lands and stops after the last, ignoring ``every``.
    Missing regions are not filled until the gold step.
    """
    store = Store.open(spark, schema)
    silver = UpsertTable(
        store,
        "facilities_silver",
        _COLUMNS,
        "Each facility's latest cleaned record.",
        _LATEST_RECORD,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze = with_source_order(batch_df).selectExpr(
            *FACILITY_COLUMNS, "source_order", "1L AS records_seen"
        )
        silver.upsert(batch_id, clean(bronze))

    def ingest_folder(folder: str, every: str | None) -> None:
        stream = read_bronze(spark, folder, stream=True, **SOURCE_OPTIONS)
        run_stream(store, silver.name, stream, process_batch, every)

    if landing:
        ingest_folder(landing, every)
    else:
        lines = open_tables(spark, source)["facility_csv_lines"]
        folder = store.folder("landing")
        for last_line_id in _get_wave_boundaries(lines, waves):
            land_lines(lines, HEADER, folder, through=last_line_id)
            ingest_folder(folder, every=None)
    return silver.read().selectExpr(
        *FACILITY_COLUMNS, "source_order.file_name AS source_file", "records_seen"
    )


def _get_wave_boundaries(lines: DataFrame, waves: int) -> list[int]:
    """Return the line ids that split the archive into waves with roughly equal numbers of whole files."""
    file_boundaries = lines.groupBy("file_name").agg(F.max("line_id").alias("line_id"))
    quantiles = [wave / waves for wave in range(1, waves + 1)]
    return sorted(
        set(
            file_boundaries.agg(F.percentile_approx("line_id", quantiles)).first()[0]
            or ()
        )
    )
