"""Test tree-reduction BPE encoding against sequential merging and tiktoken."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_DOCUMENTS, vocabulary_file
from tests.support import assert_rows_equal
from wardlight.llm import bpe, words
from wardlight.llm.bpe import (
    SPLIT_PATTERN,
    TreeEncoder,
    decode_tokens,
    encode_texts,
    read_ranks,
    build_text_encoder,
)
from wardlight.llm.queries import BYTE_VOCABULARY

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def standard(ranks):
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("seed", range(20))
def test_join_matches_merge_for_random_ranks(seed):
    rng = Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(30)})
    encoder = TreeEncoder(
        BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 400), len(tokens))))
    )
    for _ in range(100):
        data = bytes(rng.choices(b"ab", k=rng.randint(0, 80)))
        split_at = rng.randint(0, len(data))
        assert encoder.join(
            encoder.reduce(data[:split_at]), encoder.reduce(data[split_at:])
        ) == encoder.merge(data)


def test_boundary_merge_cascades_through_entire_left_segment():
    data = bytes(range(100))
    encoder = TreeEncoder(BYTE_RANKS | {data[i : i + 2]: 400 - i for i in range(99)})
    assert encoder.join(encoder.merge(data[:99]), encoder.merge(data[99:])) == tuple(
        range(400, 300, -2)
    )


@pytest.mark.parametrize("unit", ["a", " ", "-", "ha", "0", "é"])
def test_long_repeated_text_matches_tiktoken(ranks, standard, unit):
    assert TreeEncoder(ranks).encode(unit * 50_001) == standard.encode_ordinary(
        unit * 50_001
    )


def test_pretokenization_matches_tiktoken_across_unicode_planes(ranks, standard):
    # The apostrophe starts a contraction after a letter or digit, and otherwise ends a run of punctuation.
    text = "".join(
        f"{chr(codepoint)}'s"
        for codepoint in range(0, 0x110000, 13)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert TreeEncoder(ranks).encode(text) == standard.encode_ordinary(text)


@pytest.mark.parametrize("size", [1, 5, 16])
def test_windowed_splitting_matches_full_text_encoding(
    ranks, standard, monkeypatch, size
):
    monkeypatch.setattr(bpe, "SPLIT_CHARACTERS", size)
    text = "".join(
        Random(size).choices(
            ["'re", "'ll", "'", "the", " ", "  ", "\n", "12", "...", "é"], k=20_000
        )
    )
    assert TreeEncoder(ranks).encode(text) == standard.encode_ordinary(text)


def test_cached_chunks_match_full_text_encoding(ranks, standard, monkeypatch):
    monkeypatch.setattr(words, "CACHED_CHUNK_BYTES", 200)
    encode = build_text_encoder(ranks)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.text("aAts' \n\r\t.,!#(-1é😀 　\x1c\x85́"), max_size=4))
    def assert_matches_tiktoken(texts):
        ids, offsets = encode(pa.array(texts, pa.string()))
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
            map(standard.encode_ordinary, texts)
        )

    assert_matches_tiktoken()


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_edge_case_rows_match_tiktoken_and_round_trip(documents, ranks, standard, rows):
    expected = [
        (doc_id, standard.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(
        decode_tokens(encode_texts(documents(rows), ranks), ranks), expected
    )
    assert_rows_equal(encode_texts(documents(rows), ranks, with_decoded=True), expected)


def test_unknown_ids_decode_to_null(frame):
    ids_df = frame(
        [(1, None), (2, [195]), (3, [97, None]), (4, [-1]), (5, [256])],
        "doc_id int, token_ids array<int>",
    )
    expected = [(1, b""), (2, b"\xc3"), (3, None), (4, None), (5, None)]
    assert_rows_equal(decode_tokens(ids_df, BYTE_RANKS).drop("token_ids"), expected)


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(x'61ff') AS text")
    assert (
        encode_texts(invalid_df, BYTE_RANKS, with_decoded=True).first().decoded
        == "a�".encode()
    )


def test_vocabulary_must_cover_all_bytes(documents):
    with pytest.raises(ValueError, match="256 bytes"):
        encode_texts(documents([]), {b"a": 0})
