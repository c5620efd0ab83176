"""Build training sequences from raw documents: quality filtering, exact and near deduplication, and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every stage
except the last returns a subset of the rows of ``docs``, preserving all columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.llm.corpus import read_table
from wardlight.llm.exact_dedup import drop_exact_duplicates
from wardlight.llm.quality import drop_low_quality
from wardlight.llm.queries import packing_manifest, train_quality_classifier
from wardlight.llm.simhash import drop_near_duplicates
from wardlight.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on the labelled rows of ``docs``. Keep all if none are labelled.

    Predictions depend only on the full text, so duplicate rows get the same result. Null or empty texts are kept if
    most labelled documents are high quality.
    """
    return drop_low_quality(
        docs, train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Null, empty and blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows into sequences. A null or empty text contributes only the end token."""
    return packing_manifest(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
