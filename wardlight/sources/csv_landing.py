"""Read and write a landing folder of CSV files with headers, preserving record order.

The folder contains either plain files, ordered by modification time, or files written by
:func:`land_lines`. The latter are split into chunks so that a large file can be written in parallel::

    wave=<last line_id>/arrival=<first line_id>/file_name=<name>/line_offset=<n>/part-*.txt

Each chunk is a standalone CSV file with its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardlight.functions.quoting import quote_identifier, literal, literals
from wardlight.operators.joins import lookup_join
from wardlight.session import materialize, shuffle_partitions
from wardlight.sources import files

MIN_CHUNK_LINES = 10_000
MAX_CHUNK_LINES = 1_000_000
SOURCE_ORDER_TYPE = (
    "struct<arrival: bigint, file_name: string, block_start: bigint, serial: bigint>"
)

# Standard CSV: quotes are escaped by doubling, and backslashes are literal characters.
_CSV_OPTIONS = {"escape": '"'}
_CHUNK_PARTITION_COLUMNS = ("arrival", "file_name", "line_offset")
_CHUNK_PARTITION_SCHEMA = "arrival bigint, file_name string, line_offset bigint"
_FILE_METADATA_EXPRS = (
    "unix_micros(_metadata.file_modification_time) AS arrival",
    "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
    "0L AS line_offset",
)


def land_lines(
    lines_df: DataFrame, header: Sequence[str], folder: str, through: int | None = None
) -> None:
    """Write archived lines not yet in ``folder`` as one ``wave`` partition, up to line ID ``through`` (inclusive)."""
    spark = lines_df.sparkSession
    landed_ids = [
        int(path.rsplit("=", 1)[1])
        for path in files.glob_paths(spark, folder, "wave=*")
    ]
    if landed_ids:
        lines_df = lines_df.filter(f"line_id > {max(landed_ids)}")
    if through is not None:
        lines_df = lines_df.filter(f"line_id <= {through}")
    line_count, max_id = lines_df.selectExpr("count(*)", "max(line_id)").first()
    files.make_folder(spark, folder)
    if line_count:
        files.write_folder_atomically(
            spark,
            _build_chunk_writer(lines_df, header, line_count),
            folder,
            f"wave={max_id}",
        )


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each ``file_name`` with its last chunk's ``arrival``. Uses only file metadata and includes empty files."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = _read_landing_folder(
        spark, spark.read.format("binaryFile"), folder, schema, []
    )
    return files_df.groupBy("file_name").agg(F.max("arrival").alias("arrival"))


def read_records(
    spark: SparkSession,
    folder: str,
    header: Sequence[str],
    *,
    stream: bool = False,
    **options: str | int | bool,
) -> DataFrame:
    """Read CSV records as raw string columns named by ``header``, with source file metadata.

    Missing fields are null, extra fields and blank lines are skipped, and a header mismatch fails the
    read. ``options`` are passed to Spark's CSV reader. See :func:`with_source_order` for ordering.
    """
    reader = (spark.readStream if stream else spark.read).format("csv")
    reader = reader.options(header=True, enforceSchema=False, **_CSV_OPTIONS, **options)
    return _read_landing_folder(
        spark,
        reader,
        folder,
        _build_string_schema(header),
        [quote_identifier(name) for name in header],
    )


def with_source_order(df: DataFrame) -> DataFrame:
    """Add a monotonically increasing ``source_order`` column. Must be applied before any shuffle."""
    order_expr = "struct(arrival, file_name, block_start, monotonically_increasing_id() AS serial)"
    return df.selectExpr("* EXCEPT (block_start)", f"{order_expr} AS source_order")


def read_numbered_records(
    spark: SparkSession, folder: str, header: Sequence[str]
) -> DataFrame:
    """Read records like :func:`read_records`, with ``file_name``, the exact ``line_no`` and ``cell_count``.

    The CSV reader drops blank lines before they can be counted, so the files are read as text. Each line gets a
    sequential ID at read time, which is converted to a line number using the line counts of the file's earlier blocks.
    Raises ``ValueError`` on a header mismatch.
    """
    block_keys = ["arrival", "file_name", "block_start"]
    text_df = _read_landing_folder(
        spark, spark.read.format("text"), folder, "value string", ["value"]
    )
    # Materialize to keep the IDs stable: they depend on file splits, which change with the number of executors.
    lines_df = materialize(
        text_df.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    block_stats_df = lines_df.groupBy(*block_keys).agg(
        F.expr("count(*) AS size"),
        F.expr("min(serial) AS first_serial"),
        F.expr("min_by(value, serial) AS value"),
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY arrival, file_name ORDER BY block_start) - size"
    )
    blocks_df = materialize(
        block_stats_df.selectExpr(
            *block_keys, "value", f"{offset_expr} - first_serial + 1 AS shift"
        )
    )

    quoted_cols = [quote_identifier(name) for name in header]
    header_matches = f"cell_count = {len(header)} AND array({', '.join(quoted_cols)}) <=> array({literals(header)})"
    if (
        mismatch := _split(blocks_df.filter("block_start = 0"), header)
        .filter(f"NOT ({header_matches})")
        .first()
    ):
        raise ValueError(
            f"{mismatch.file_name} starts with {mismatch.value!r}, not with the header {','.join(header)}"
        )

    records_df = lookup_join(lines_df, blocks_df.drop("value"), block_keys).filter(
        "shift + serial > 1 AND trim(value) != ''"
    )
    numbered_df = records_df.selectExpr(
        "file_name", "line_offset + shift + serial AS line_no", "value"
    )
    return _split(numbered_df, header).drop("value")


def _build_chunk_writer(
    df: DataFrame, header: Sequence[str], line_count: int
) -> DataFrameWriter:
    """Build a writer that chunks about ``line_count`` rows of ``line_id, file_name, line_no, line_text`` into files.

    A chunk contains consecutive lines from one file within one line ID range (``span``). Line IDs are unique, so
    the range size bounds each window partition regardless of file size.
    """
    spark = df.sparkSession
    num_partitions = min(
        shuffle_partitions(spark),
        max(line_count // MIN_CHUNK_LINES, spark.sparkContext.defaultParallelism),
    )
    span_size = min(
        max(line_count // (4 * num_partitions), MIN_CHUNK_LINES), MAX_CHUNK_LINES
    )
    spans_df = df.selectExpr(
        "*", f"line_id - pmod(line_id, {span_size}) AS span"
    ).repartition(num_partitions, "span")
    window = "OVER (PARTITION BY span ORDER BY line_id)"
    is_consecutive = (
        f"lag(file_name) {window} = file_name AND lag(line_no) {window} = line_no - 1"
    )
    line_with_header = f"concat({literal(','.join(header))}, '\\n', line_text)"
    chunks_df = spans_df.selectExpr(
        "*", f"({is_consecutive}) IS NOT TRUE AS starts"
    ).selectExpr(
        "line_id",
        f"last(IF(starts, line_id, NULL), true) {window} AS arrival",
        "file_name",
        f"last(IF(starts, greatest(line_no - 2, 0), NULL), true) {window} AS line_offset",
        f"IF(starts AND line_no > 1, {line_with_header}, line_text) AS value",
    )
    sorted_df = chunks_df.sortWithinPartitions(
        *_CHUNK_PARTITION_COLUMNS, "line_id"
    ).drop("line_id")
    return sorted_df.write.partitionBy(*_CHUNK_PARTITION_COLUMNS).format("text")


def _read_landing_folder(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    schema: str,
    columns: Sequence[str],
) -> DataFrame:
    """Read ``columns`` and source file metadata from a landing folder in the plain or chunked layout."""
    metadata_exprs = _FILE_METADATA_EXPRS
    if files.glob_paths(spark, folder, "{wave=*/,}arrival=*"):
        schema = f"{schema}, {_CHUNK_PARTITION_SCHEMA}"
        metadata_exprs = _CHUNK_PARTITION_COLUMNS
    return (
        reader.schema(schema)
        .load(folder)
        .selectExpr(
            *columns, *metadata_exprs, "_metadata.file_block_start AS block_start"
        )
    )


def _build_string_schema(header: Sequence[str]) -> str:
    return ", ".join(f"{quote_identifier(name)} string" for name in header)


def _split(lines_df: DataFrame, header: Sequence[str]) -> DataFrame:
    options_sql = literals(text for option in _CSV_OPTIONS.items() for text in option)
    parsed_df = lines_df.selectExpr(
        "*",
        f"from_csv(value, {literal(_build_string_schema(header))}, map({options_sql})) AS cells",
        """length(regexp_replace(value, '"[^"]*"|[^,"]+', '')) + 1 AS cell_count""",
    )
    return parsed_df.selectExpr(*lines_df.columns, "cells.*", "cell_count")
