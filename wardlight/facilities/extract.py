"""Generate a deliberately dirty CSV extract of the facility dimension for training and testing the cleaning rules."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.facilities.bronze import HEADER, read_bronze
from wardlight.facilities.cleaning import FACILITY_COLUMNS, clean, conform
from wardlight.functions.quoting import literal, literals
from wardlight.functions.states import state_name
from wardlight.functions.text import to_csv_line
from wardlight.operators.ordering import with_position
from wardlight.session import checkpoint, new_scratch_path
from wardlight.sources import files
from wardlight.sources.csv_landing import with_source_order
from wardlight.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# The extract is written to facilities_raw.csv. Large extracts roll over to facilities_raw_00001.csv and so on.
EXTRACT_FILES = "facilities_raw{,_[0-9][0-9][0-9][0-9][0-9]}.csv"
RECORDS_PER_FILE = 500_000

REPEATED_ROW = 2
EMPTIED_REGIONS = 2


@dataclass(frozen=True)
class RoundTripResult:
    """Result of comparing a cleaned extract with its source dimension. ``rows`` holds the per-facility results."""

    rows: DataFrame
    expected_rows: int
    cleaned_rows: int
    null_regions: int
    restored_rows: int

    @property
    def passed(self) -> bool:
        return self.expected_rows == self.cleaned_rows == self.restored_rows

    def __str__(self) -> str:
        return (
            f"{'PASS' if self.passed else 'FAIL'}: {self.cleaned_rows} cleaned rows against {self.expected_rows} "
            f"expected, {self.null_regions} without a region, {self.restored_rows} restored exactly"
        )


def facility_extract_staging(
    spark: SparkSession, source: Source, *, landing: str | None = None
) -> DataFrame:
    """Stage the dirty extract in the ``landing`` directory, then read it back and return its records."""
    records = generate_dirty_records(open_tables(spark, source)["dim_facility"])
    return read_extract(
        spark, write_extract(records, landing or new_scratch_path(spark, "landing"))
    )


def facility_extract_round_trip(
    spark: SparkSession,
    source: Source,
    *,
    landing: str | None = None,
    check_only: bool = False,
) -> DataFrame:
    """Verify that cleaning the dirty extract restores each original facility record.

    The result is logged. The extract is published to ``landing`` only if every row is restored and
    ``check_only`` is false.
    """
    dimension = open_tables(spark, source)["dim_facility"]
    records = generate_dirty_records(dimension)
    result = verify_extract(
        write_extract(records, new_scratch_path(spark, "candidate")), dimension
    )
    log.log(
        logging.INFO if result.passed else logging.WARNING,
        "Facility extract round trip %s",
        result,
    )
    if result.passed and not check_only:
        log.info(
            "Released %s",
            write_extract(records, landing or new_scratch_path(spark, "landing")),
        )
    return result.rows


def generate_dirty_records(dimension: DataFrame) -> DataFrame:
    """Generate facility records with simulated data entry errors, numbered by ``record_no`` in id order.

    Padding, state format and facility type casing cycle by row. One row is duplicated, and a few have their
    region blanked where it can be filled from an earlier row in the same city.
    """
    filled = dimension.selectExpr(
        *(f"coalesce({column}, '') AS {column}" for column in FACILITY_COLUMNS)
    )
    indexed = with_position(filled, ["length(facility_id)", "facility_id"])
    first_position_per_city = indexed.groupBy("city").agg(
        F.min("position").alias("position")
    )
    fillable_positions = indexed.select("position").join(
        first_position_per_city, "position", "left_anti"
    )
    blank_region_positions = [
        row.position
        for row in fillable_positions.orderBy("position").take(EMPTIED_REGIONS)
    ]

    with_duplicate = indexed.selectExpr(
        "*", f"explode(sequence(0, int(position = {REPEATED_ROW}))) AS copy"
    )

    def cycle_variants(*variants: str) -> str:
        cases = " ".join(
            f"WHEN {index} THEN {variant}" for index, variant in enumerate(variants)
        )
        return f"CASE (position + copy) % {len(variants)} {cases} END"

    return with_duplicate.selectExpr(
        f"position + 1 + IF(position > {REPEATED_ROW}, 1, copy) AS record_no",
        "facility_id",
        "IF((position + copy) % 4 = 0, concat('  ', facility_name, ' '), facility_name) AS facility_name",
        cycle_variants("lower(facility_type)", "upper(facility_type)", "facility_type")
        + " AS facility_type",
        "concat(city, repeat(' ', copy)) AS city",
        cycle_variants(
            state_name("state"), "concat(state, ' ')", "lower(state)", "state"
        )
        + " AS state",
        f"IF(position IN ({literals(blank_region_positions or [None])}), '', region) AS region",
    )


def write_extract(records: DataFrame, landing: str) -> str:
    """Write the header, records and a trailing blank line, overwriting any existing extract; return ``landing``.

    If the previous extract had more files, the extra files are truncated to just the header.
    """
    spark = records.sparkSession
    record_count = records.count()
    last_file_index = max(record_count - 1, 0) // RECORDS_PER_FILE
    num_files = max(
        last_file_index + 1, len(files.glob_paths(spark, landing, EXTRACT_FILES))
    )
    body = records.selectExpr(
        f"(record_no - 1) DIV {RECORDS_PER_FILE} AS piece",
        "record_no",
        to_csv_line(FACILITY_COLUMNS),
    )
    headers = spark.range(num_files, numPartitions=1).selectExpr(
        "id", "0", literal(",".join(HEADER))
    )
    lines = body.union(headers).union(
        spark.sql(f"VALUES ({last_file_index}, {record_count + 1}, '')")
    )
    sorted_lines = (
        lines.repartition(num_files, "piece")
        .sortWithinPartitions("piece", "record_no")
        .drop("record_no")
    )
    file_names = [
        "facilities_raw.csv",
        *(f"facilities_raw_{index:05d}.csv" for index in range(1, num_files)),
    ]
    files.overwrite_files(
        spark,
        sorted_lines.toDF("piece", "line").write.partitionBy("piece").format("text"),
        landing,
        file_names,
    )
    return landing


def read_extract(spark: SparkSession, landing: str) -> DataFrame:
    """Read the extract in ``landing``, numbering records from 1. Fields may contain line breaks."""
    records = with_source_order(
        read_bronze(
            spark, landing, pathGlobFilter=EXTRACT_FILES, multiLine=True, lineSep="\n"
        )
    )
    file_index = "bigint(coalesce(regexp_substr(file_name, '[0-9]+'), '0'))"
    file_row_number = "row_number() OVER (PARTITION BY file_name ORDER BY source_order)"
    return records.selectExpr(
        f"{file_index} * {RECORDS_PER_FILE} + {file_row_number} AS record_no",
        *FACILITY_COLUMNS,
    )


def verify_extract(landing: str, dimension: DataFrame) -> RoundTripResult:
    """Read the extract in ``landing``, clean it, and compare the result with ``dimension``."""
    cleaned = conform(clean(read_extract(dimension.sparkSession, landing)), "record_no")
    columns_sql = ", ".join(f"coalesce({column}, '')" for column in FACILITY_COLUMNS)
    joined = dimension.selectExpr(
        "facility_id", f"array({columns_sql}) AS original"
    ).join(
        cleaned.selectExpr("facility_id", f"array({columns_sql}) AS result", "region"),
        "facility_id",
        "full",
    )
    comparison = checkpoint(
        joined.selectExpr(
            "facility_id",
            "region AS conformed_region",
            "region IS NOT NULL AND original <=> result AS restored",
            "original IS NOT NULL AS expected",
            "result IS NOT NULL AS cleaned",
        )
    )
    conditions = (
        "expected",
        "cleaned",
        "cleaned AND conformed_region IS NULL",
        "restored",
    )
    counts = comparison.selectExpr(
        *(f"count_if({condition})" for condition in conditions)
    ).first()
    return RoundTripResult(
        comparison.filter("expected").drop("expected", "cleaned"), *counts
    )
