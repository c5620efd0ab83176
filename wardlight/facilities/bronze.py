"""Bronze layer: read the site directory's landed CSV files without cleaning them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.text import snake_case_names
from wardlight.session import new_scratch_path
from wardlight.sources.csv_landing import (
    land_lines,
    read_numbered_records,
    read_records,
)
from wardlight.sources.tables import Source, Tables, open_tables

HEADER = ("Facility ID", "Facility Name", "Type", "City", "State", "Region")
COLUMN_NAMES = snake_case_names(HEADER, {"Type": "facility_type"})


def land_archive(tables: Tables, landing: str) -> str:
    """Write any files archived in ``facility_csv_lines`` that are missing from ``landing``, and return its path."""
    land_lines(tables["facility_csv_lines"], HEADER, landing)
    return landing


def read_bronze(
    spark: SparkSession, landing: str, **options: str | int | bool
) -> DataFrame:
    """Read the landed records as six raw string columns with snake_case names, plus source metadata."""
    return read_records(spark, landing, HEADER, **options).withColumnsRenamed(
        COLUMN_NAMES
    )


def facility_bronze_read(
    spark: SparkSession, source: Source, *, landing: str | None = None
) -> DataFrame:
    """Return raw records with their source file, line number and a flag for whether they have six fields.

    ``landing`` is a directory of CSV files. If omitted, the archived files in ``source`` are landed first.
    """
    landing = landing or land_archive(
        open_tables(spark, source), new_scratch_path(spark, "landing")
    )
    records = read_numbered_records(spark, landing, HEADER).withColumnsRenamed(
        COLUMN_NAMES
    )
    return records.selectExpr(
        "* EXCEPT (cell_count)", f"cell_count = {len(HEADER)} AS has_six_cells"
    )
