"""Test the quality classifier on held-out texts and against a reference k-NN vote.

The texts are synthetic, and half are deliberately corrupted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text
from tests.support import assert_rows_equal
from wardlight.llm.quality import (
    QualityModel,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    compute_term_weights,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
TEXT_CORRUPTIONS = [
    lambda words: [f"{word.upper()}??" for word in words],
    lambda words: [word for word in words[:5] for _ in range(15)],
    lambda words: [f"{i * 7919} ~" for i in range(len(words))],
]


def make_document_text(doc_id: int) -> str:
    text = generate_text(doc_id, 40 + doc_id % 100)
    return text if doc_id % 2 else " ".join(TEXT_CORRUPTIONS[doc_id % 3](text.split()))


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]


@pytest.fixture
def model(documents, frame) -> QualityModel:
    edge_case_labels = [
        (None, 1),
        (300, None),
        (301, 0),
        (301, 1),
        (302, 7),
        (999, 1),
        (1, 1),
    ]
    labels_df = frame(
        [(doc_id, doc_id % 2) for doc_id in range(200)] + edge_case_labels, LABEL_SCHEMA
    )
    return fit_quality_model(documents(ROWS + ROWS[:3]), labels_df)


def test_classifies_held_out_texts_correctly(documents, model):
    assert len(model.labels) == 200
    filtered_df = drop_low_quality(documents(ROWS[200:]), model)
    assert filtered_df.columns == documents([]).columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(201, 400, 2)
    )


def test_scores_match_cosine_weighted_knn_vote(model):
    noisy_model = QualityModel(
        model.basis,
        model.vectors,
        np.random.default_rng(0).integers(0, 2, 200),
        neighbors=7,
    )
    texts = pa.array([text for _, text in ROWS[201::2]])
    for vector, score in zip(
        compute_term_weights(texts) @ noisy_model.basis, noisy_model.scores(texts)
    ):
        similarities = noisy_model.vectors @ vector / np.linalg.norm(vector)
        top_k = np.argsort(similarities)[-7:]
        assert score == pytest.approx(
            np.average(noisy_model.labels[top_k], weights=similarities[top_k]), abs=1e-4
        )


def test_vote_includes_all_neighbors_tied_at_rank_k(model):
    tied_model = QualityModel(
        model.basis,
        np.repeat(model.vectors[1:2], 4, axis=0),
        np.array([1, 0, 0, 0]),
        neighbors=1,
    )
    assert tied_model.scores(pa.array([ROWS[1][1]])).tolist() == [0.25]


def test_score_depends_only_on_text(documents, model):
    expected = [
        (doc_id, model.scores(pa.array([text or ""])).item())
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert [score for _, score in expected[:3]] == [0.5] * 3
    assert_rows_equal(score_quality(documents(EDGE_CASE_DOCUMENTS), model), expected)
    assert score_quality(documents([]), model).isEmpty()


def test_training_sample_is_capped_and_may_be_empty(documents, frame):
    labels_df = frame([(doc_id, 1) for doc_id in range(400)], LABEL_SCHEMA)
    assert (
        len(fit_quality_model(documents(ROWS), labels_df, max_labelled=30).labels) == 30
    )
    for rows, expected in (([], 0.5), ([(1, None)], 1)):
        assert fit_quality_model(documents(rows), labels_df).scores(
            pa.array(["some text"])
        ).tolist() == [expected]
