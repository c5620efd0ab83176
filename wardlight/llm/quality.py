"""A k-nearest-neighbors classifier for document quality.

Each text is represented as a bag of hashed terms: words, word shapes and transitions between adjacent words. Latent
semantic analysis of the labelled sample gives a basis for embedding each document as a low-dimensional unit vector.
Exact cosine similarities between documents and all labelled vectors are then computed in blocks.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.quoting import quote_identifier
from wardlight.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    slice_by_size,
    map_slices,
    prepare_workers,
    get_bytes_and_offsets,
    release_memory,
)
from wardlight.llm.corpus import select_id_and_text, repartition_if_small, sanitize_text
from wardlight.llm.words import hash_words, split_words

TERM_BITS = 9
TERMS_PER_KIND = 1 << TERM_BITS
TERMS = 3 * TERMS_PER_KIND
COSINES_PER_BLOCK = 1 << 20
MAX_MODEL_BYTES = 256 << 20

# Vector components are multiples of this step, so dot products have no rounding error in any summation order.
QUANTIZATION_STEP = 2.0**-20

# Maps each byte to its character class for word shape features. ASCII punctuation maps to itself.
BYTE_CLASSES = np.arange(256, dtype=np.uint64)
BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
BYTE_CLASSES[[*string.ascii_uppercase.encode()]] = ord("A")
BYTE_CLASSES[[*string.digits.encode()]] = ord("0")


@dataclass(frozen=True)
class QualityModel:
    """A ``basis`` that projects term weights into latent space, plus the training ``vectors`` and ``labels``."""

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbors: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of each text's nearest neighbors with label 1, weighted by cosine similarity.

        All neighbors tied at rank k are included. A text with no similar neighbors, such as an empty text, falls
        back to the mean training label, or to 0.5 if the training set is empty.
        """
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 0.5)
        if not len(self.labels):
            return scores
        kth_index = max(0, len(self.labels) - self.neighbors)
        # Adding a fixed overhead per text limits a block's row count as well as its size in bytes.
        row_overhead = SLICE_BYTES * max(len(self.labels), TERMS) // COSINES_PER_BLOCK
        for block in slice_by_size(
            pc.binary_length(texts).to_numpy() + np.int64(row_overhead), SLICE_BYTES
        ):
            similarities = (
                _normalize_and_quantize(compute_term_weights(texts[block]) @ self.basis)
                @ self.vectors.T
            )
            thresholds = np.partition(similarities, kth_index, axis=1)[
                :, kth_index, None
            ]
            rows, neighbor_indices = np.nonzero(
                similarities >= np.maximum(thresholds, QUANTIZATION_STEP)
            )
            weights = similarities[rows, neighbor_indices]
            positive_weight, total_weight = (
                np.bincount(rows, values, len(similarities))
                for values in (weights * self.labels[neighbor_indices], weights)
            )
            np.divide(
                positive_weight, total_weight, out=scores[block], where=total_weight > 0
            )
        return scores

    def score_of(self, spark: SparkSession, text_column: str) -> Column:
        """Return a column of quality scores for ``text_column``. The model is broadcast to avoid a shuffle."""
        prepare_workers(spark)
        model_bc = spark.sparkContext.broadcast(self)

        def quality_score(texts: pa.Array) -> pa.Array:
            scores = model_bc.value.scores(texts)
            release_memory()
            return pa.array(scores)

        return F.arrow_udf(quality_score, "double")(sanitize_text(text_column))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 8192,
    dimensions: int = 64,
    neighbors: int = 15,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``. Features are derived from the text only.

    At most ``max_labelled`` documents are sampled by id hash, which bounds both the data collected to the driver and
    the model size. Null ids, null labels and ids with conflicting labels are ignored. Documents are deduplicated by
    id, keeping the first text in sort order.
    """
    if (
        min(max_labelled, dimensions, neighbors) < 1
        or 4 * max_labelled * max(TERMS, 2 * dimensions) > MAX_MODEL_BYTES
    ):
        raise ValueError(
            f"The sizes must be positive, and the sample's terms must fit in {MAX_MODEL_BYTES} bytes."
        )
    texts = select_id_and_text(docs, id_column, text_column)
    raw_labels = labels.selectExpr(
        f"bigint({quote_identifier(id_column)}) AS doc_id",
        f"int({quote_identifier(label_column)}) AS label",
    )
    valid_labels = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("avg(label) label"))
        .filter("label IN (0, 1)")
    )
    matched_labels = valid_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labelled
    )
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.expr("min(text) AS text"))
    )

    def extract_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        weights = compute_term_weights(batch["text"]).astype(np.float32)
        terms = to_binary_array(
            weights.ravel(), TERMS * np.arange(len(batch) + 1)
        ).cast(pa.binary())
        return batch.drop_columns("text").append_column("terms", terms)

    rows = sorted(
        map_slices(
            sample, extract_features, "doc_id long, label double, terms binary"
        ).collect()
    )
    weights = np.frombuffer(b"".join(row.terms for row in rows), np.float32).reshape(
        len(rows), TERMS
    )
    basis = _fit_latent_basis(weights, dimensions)
    vectors = _normalize_and_quantize(
        (weights @ basis.astype(np.float32)).astype(np.float64)
    )
    return QualityModel(
        basis, vectors, np.array([row.label for row in rows]), neighbors
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``, including rows with null or duplicate ids.

    Scores range from 0 to 1 and depend only on the document's full text. A null text is scored as an empty string.
    """
    texts = repartition_if_small(select_id_and_text(docs, id_column, text_column))
    return texts.select(
        "doc_id", model.score_of(docs.sparkSession, "text").alias("score")
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``min_score``, preserving all columns."""
    return docs.filter(model.score_of(docs.sparkSession, text_column) >= min_score)


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return one row of term weights per text, computed as ``sqrt(term count / word count)``."""
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    data, offsets = get_bytes_and_offsets(encoded.dictionary)
    starts, ends = offsets[:-1], offsets[1:]
    first, middle, last = (
        BYTE_CLASSES[data[positions]]
        for positions in (starts, (starts + ends - 1) // 2, ends - 1)
    )
    shapes = (
        first << 24
        | middle << 16
        | last << 8
        | np.minimum((ends - starts) // 4, 4).astype(np.uint64)
    )

    word_ids = encoded.indices.to_numpy()
    row_offsets = np.repeat(np.arange(len(texts)) * TERMS_PER_KIND, word_counts)
    is_same_text = row_offsets[1:] == row_offsets[:-1]
    prev_words = word_ids[:-1][is_same_text]
    next_words = word_ids[1:][is_same_text]
    transitions = np.where(
        prev_words == next_words,
        np.uint64(1 << 16),
        last[prev_words] << 8 | first[next_words],
    )
    indices_by_kind = (
        row_offsets + _hash_terms(hash_words(encoded.dictionary))[word_ids],
        row_offsets + _hash_terms(shapes)[word_ids],
        row_offsets[1:][is_same_text] + _hash_terms(transitions),
    )
    num_bins = len(texts) * TERMS_PER_KIND
    frequencies = np.hstack(
        [
            np.bincount(indices, minlength=num_bins).reshape(-1, TERMS_PER_KIND)
            for indices in indices_by_kind
        ]
    )
    return np.sqrt(frequencies / np.maximum(word_counts, 1)[:, None])


def _hash_terms(values: np.ndarray) -> np.ndarray:
    """Map values to term buckets using Fibonacci (golden ratio multiplicative) hashing."""
    return (values * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TERM_BITS)).astype(
        np.int64
    )


def _fit_latent_basis(weights: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors of the TF-IDF matrix by subspace iteration and scale them by the IDF."""
    idf = (1 + np.log((1 + len(weights)) / (1 + np.count_nonzero(weights, axis=0))))[
        :, None
    ]
    gram = idf * (weights.T @ weights) * idf.T
    subspace = np.random.default_rng(0).standard_normal(
        (TERMS, min(2 * dimensions, TERMS))
    )
    for _ in range(4):
        subspace = np.linalg.qr(gram @ subspace).Q
    eigenvalues, eigenvectors = np.linalg.eigh(subspace.T @ gram @ subspace)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[-dimensions:]
    return idf * (subspace @ eigenvectors[:, top_indices])


def _normalize_and_quantize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        np.round(vectors / np.where(norms > 0, norms, 1) / QUANTIZATION_STEP)
        * QUANTIZATION_STEP
    )
