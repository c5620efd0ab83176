"""Queries that run each operator on a full corpus table with production settings and return a compact report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.bpe import encode_texts, read_ranks
from wardlight.llm.corpus import in_fold, read_table, tokenizer_path
from wardlight.llm.embedding_dedup import find_embedding_duplicates
from wardlight.llm.exact_dedup import find_exact_duplicates
from wardlight.llm.html_text import extract_main_text
from wardlight.llm.licenses import scan_licenses
from wardlight.llm.ngram_model import score_texts
from wardlight.llm.ngram_training import train_ngram_model
from wardlight.llm.packing import pack_documents
from wardlight.llm.quality import QualityModel, fit_quality_model, score_quality
from wardlight.llm.simhash import find_simhash_duplicates

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, license phrase positions and labels, full label list and score."""
    return scan_licenses(read_table(spark, folder, "documents")).documents.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(array_sort(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    ranks = read_ranks(tokenizer_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_texts(
        read_table(spark, folder, "documents"), ranks, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def sequence_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the :func:`packing_manifest` for all documents."""
    return packing_manifest(read_table(spark, folder, "documents"), tokenizer_dir)


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences and a checksum of its token ids."""
    pieces = pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), end_id=END_OF_DOCUMENT
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus and a unigram baseline."""
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(10, 0)
    model = train_ngram_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.expr(f"{model.train_tokens}L AS train_tokens"),
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's duplicate group and its number of same-label neighbors with cosine similarity >= 0.93."""
    return find_embedding_duplicates(read_table(spark, folder, "embeddings"))


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, the id of the retained document and the text digest."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's holdout flag, quality score and predicted label."""
    docs = read_table(spark, folder, "documents")
    scored = score_quality(
        docs, train_quality_classifier(docs, read_table(spark, folder, "labels"))
    )
    return scored.select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) predicted"),
    )


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the classifier on two thirds of the labels, holding out the rest for evaluation."""
    return fit_quality_model(docs, labels.filter(~_is_label_held_out()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its connected component at Hamming distance <= 4."""
    return find_simhash_duplicates(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "format_string('%016x', fingerprint) AS fingerprint",
        "component_id",
        "kept",
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, folder, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def _is_label_held_out() -> Column:
    return in_fold(3, 1)
