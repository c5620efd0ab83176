"""Test the license scan against a brute-force comparison of all blocks and templates, using synthetic texts."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS
from tests.support import assert_rows_equal, executed_plans
from wardlight.llm.licenses import BLOCK_END_PATTERN, WORD_PATTERN, scan_licenses


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


@pytest.mark.parametrize("threshold", ["0.3", "0.7", "1.0"])
def test_candidate_filters_preserve_all_matches(documents, threshold):
    rng = Random(3)

    def generate_sentence(max_words: int) -> str:
        return " ".join(
            rng.choices("abcde", [9, 5, 3, 2, 1], k=rng.randint(2, max_words))
        )

    templates = {f"t{i}": [generate_sentence(14)] for i in range(25)}
    rows = [
        (doc_id, "\n\n".join(generate_sentence(30) for _ in range(3)))
        for doc_id in range(100)
    ]
    expected = [
        (doc_id, block_index, label, len(shared_bigrams) / len(template_bigrams))
        for doc_id, text in rows
        for block_index, block in enumerate(re.split(BLOCK_END_PATTERN, text))
        for label, (template,) in templates.items()
        for template_bigrams in [set(pairwise(words(template)))]
        if Fraction(
            len(shared_bigrams := template_bigrams & set(pairwise(words(block)))),
            len(template_bigrams),
        )
        >= Fraction(threshold)
    ]
    matches_df = scan_licenses(
        documents(rows), templates, {}, threshold=float(threshold)
    ).matches
    assert 0 < len(expected) < 25 * 300
    assert_rows_equal(matches_df.drop("template"), expected)


def test_labels_phrases_and_edited_multiline_notices_without_python_udfs(
    spark, documents
):
    rows = [
        (1, "UNDER the.\n\nMIT_license; cc-by-nc, CC BY NC"),
        (
            2,
            "Redistribution and use in source and\nbinary forms, with or without changes, are permitted\n"
            "provided that the following conditions are met",
        ),
        (3, "License the MIT under éunder the mit license Apache License version 22"),
    ]
    with executed_plans(spark) as plans:
        results = {
            row.doc_id: row
            for row in scan_licenses(documents(rows)).documents.collect()
        }
    assert results[1].phrases == [(0, "mit"), (4, "cc-by-nc"), (7, "cc-by-nc")]
    assert (results[1].labels, results[1].score) == (["cc-by-nc", "mit"], 1)
    assert results[2].labels == ["bsd"] and 0.85 <= results[2].score < 1
    assert results[3].phrases == []
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_scans_each_edge_case_row_independently(documents, rows):
    rows_with_notice = [
        (doc_id, f"{text or ''}\n\nAll rights reserved") for doc_id, text in rows
    ]
    expected = [(doc_id, len(words(text)), [], [], 0.0) for doc_id, text in rows]
    expected += [
        (doc_id, len(words(text)), [], ["all-rights-reserved"], 1.0)
        for doc_id, text in rows_with_notice
    ]
    assert_rows_equal(
        scan_licenses(documents(rows + rows_with_notice)).documents, expected
    )


def test_rejects_template_with_fewer_than_two_words(documents):
    with pytest.raises(ValueError, match="fewer than two words"):
        scan_licenses(documents([]), {"short": ["MIT"]})
