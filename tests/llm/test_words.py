"""Test how texts are split into chunks for the encoding cache."""

from __future__ import annotations

import sys

import pyarrow as pa

from wardlight.llm.words import split_chunks


def test_splits_non_ascii_text_into_words():
    assert split_chunks(pa.array(["да нет\n診 é"]))[0].to_pylist() == [
        "да",
        " нет",
        "\n診",
        " é",
    ]


def test_does_not_split_unicode_whitespace_runs():
    texts = [
        f"é {character}é"
        for character in map(chr, range(128, sys.maxunicode))
        if character.isspace()
    ]
    assert split_chunks(pa.array(texts))[0].to_pylist() == texts
