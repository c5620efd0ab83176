"""Test the reports and the pipeline on the sample corpus."""

from __future__ import annotations

import zlib

import duckdb
import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, vocabulary_file
from tests.support import assert_rows_equal, sample_folder
from wardlight.llm import expected_sql, queries
from wardlight.llm.corpus import read_table
from wardlight.session import materialize


def assert_matches_duckdb(df, folder: str, sql: str) -> None:
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        conn.execute(f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'")
        expected = conn.sql(sql)
        assert_rows_equal(df.select(expected.columns), expected.fetchall())


@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (queries.license_scan, expected_sql.LICENSE_PHRASES),
        (queries.exact_groups, expected_sql.EXACT_GROUPS),
    ],
    ids=["licenses", "copies"],
)
def test_report_matches_reference_sql(spark, report, sql):
    assert_matches_duckdb(
        report(spark, sample_folder("sf0.01")), sample_folder("sf0.01"), sql
    )


def test_language_model_beats_exact_unigram_baseline_on_held_out_texts(spark):
    scores_df = materialize(
        queries.language_model_scores(spark, sample_folder("sf0.01"))
    )
    assert_matches_duckdb(
        scores_df, sample_folder("sf0.01"), expected_sql.UNIGRAM_SCORES
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score - base_score) / sum(n_tokens)")
        .first()[0]
        > 0.3
    )


def test_classifier_is_accurate_on_held_out_data_for_both_classes(spark):
    folder = sample_folder("sf0.01")
    predictions_df = (
        queries.quality_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[0] < 0.1 and positive_rate_by_label[1] > 0.98


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_applies_every_stage(spark, documents, frame, tmp_path, is_empty):
    vocabulary_file(queries.PACKING_TOKENIZER)
    # The spam documents are synthetic test data.
    clean_docs = [(100 + i, generate_text(100 + i, 600)) for i in range(60)]
    spam_docs = [(200 + i, f"BUY{i}!!! NOW!!! " * 40) for i in range(40)]
    duplicates = [
        (300, clean_docs[0][1].replace(" ", "\n ")),
        (301, clean_docs[1][1] + " more"),
    ]
    rows = (
        []
        if is_empty
        else clean_docs
        + spam_docs
        + duplicates
        + [row for row in EDGE_CASE_DOCUMENTS if row[0] in (1, 2, 3, 6, -8, None)]
    )
    labels = [
        (doc_id, int(doc_id < 200)) for doc_id, _ in clean_docs[10:] + spam_docs[10:]
    ]
    frame(labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))

    first_segments_df = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").select("doc_id")
    )
    expected_ids = (
        []
        if is_empty
        else [*(doc_id for doc_id, _ in clean_docs), 1, 6, -8, None, None]
    )
    assert_rows_equal(first_segments_df, [(doc_id,) for doc_id in expected_ids])
