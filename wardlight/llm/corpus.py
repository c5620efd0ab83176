"""Corpus readers and helpers shared by all corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import quote_identifier
from wardlight.operators.joins import estimate_size_bytes
from wardlight.session import materialize, unique_name
from wardlight.sources.tables import table_path

# Composite key that distinguishes rows with null or duplicate ids and sorts by id, nulls last.
ROW_KEY = "struct(doc_id IS NULL AS anonymous, doc_id, xxhash64(text) AS text_hash)"
MAX_BROADCAST_KEYS = 1 << 20

# Inputs below this size are usually a single row group, which would be processed by only one task.
UNSPLIT_BYTES = 24 << 20
LEAST_TASK_BYTES = 512 << 10


def read_table(spark: SparkSession, folder: str | os.PathLike, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(
        F.coalesce(F.col(quote_identifier(column)).cast("string"), F.lit(""))
    )


def select_id_and_text(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Select ``doc_id`` and a sanitized, non-null ``text`` column."""
    return docs_df.select(
        F.col(quote_identifier(id_column)).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def repartition_if_small(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across the available cores. Larger inputs are already split and are left unchanged.

    Spark overestimates join output size, so after a join pass the source table as ``sized_like`` for the estimate.
    """
    size_bytes = estimate_size_bytes(rows if sized_like is None else sized_like)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // LEAST_TASK_BYTES,
    )
    return (
        rows.repartition(num_partitions)
        if size_bytes <= UNSPLIT_BYTES and num_partitions > 1
        else rows
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def filter_kept_rows(
    docs_df: DataFrame, keep_flags_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter ``docs_df`` to rows whose ``row_key`` is flagged ``kept`` in ``keep_flags_df``, preserving all columns.

    Rows are deduplicated on id and text. If the kept rows have no duplicates and few enough rows are dropped, the
    dropped keys are broadcast for an anti join. Otherwise the documents are shuffled once.
    """
    join_key = unique_name("row_key")
    doc_id = F.col(quote_identifier(id_column)).cast("long")
    key_counts_df = materialize(
        keep_flags_df.groupBy(F.col("row_key").alias(join_key), "kept").count()
    )
    # Use exactly the same key type on both sides so the join can reuse the partitioning from deduplication.
    row_key = F.struct(
        doc_id.isNull(), doc_id, F.xxhash64(sanitize_text(text_column))
    ).cast(key_counts_df.schema[join_key].dataType)
    keyed_df = docs_df.withColumn(join_key, row_key)
    dropped_count, duplicate_count = key_counts_df.selectExpr(
        "count_if(NOT kept)", "count_if(kept AND count > 1)"
    ).first()
    if not duplicate_count and dropped_count <= MAX_BROADCAST_KEYS:
        return keyed_df.join(
            F.broadcast(key_counts_df.filter("NOT kept").select(join_key)),
            join_key,
            "left_anti",
        ).drop(join_key)
    return (
        keyed_df.dropDuplicates([join_key])
        .join(key_counts_df.filter("kept").select(join_key), join_key, "left_semi")
        .drop(join_key)
    )
