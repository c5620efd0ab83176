"""Test sequence packing against exhaustive search and whole-document tokenization."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import partial
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.support import EDGE_CASE_DOCUMENTS, generate_text, vocabulary_file
from tests.support import assert_rows_equal
from wardlight.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_minimum_slack,
    pack_documents,
)
from wardlight.llm.queries import PACKING_TOKENIZER
from wardlight.llm.tokenizing import text_encoder


def test_subset_sum_maximizes_total_within_capacity():
    rng = Random(1)
    for _ in range(300):
        lengths, capacity = rng.choices([2, 3, 5, 8, 13, 20], k=9), rng.randrange(60)
        selected = solve_subset_sum(capacity, sorted(set(lengths)), Counter(lengths))
        subset_sums = (
            sum(subset) for size in range(10) for subset in combinations(lengths, size)
        )
        assert selected <= Counter(lengths)
        assert sum(selected.elements()) == max(
            total for total in subset_sums if total <= capacity
        )


def test_finds_optimal_packing_missed_by_first_fit_decreasing():
    bins, _ = pack_minimum_slack([5, 4, 4, 3, 2, 2], 10)
    assert np.bincount(bins, [5, 4, 4, 3, 2, 2]).tolist() == [10, 10]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json", None])
def test_encoder_matches_whole_text_tokenization(name):
    cross_word_bpe = models.BPE(
        {"e": 0, " ": 1, ",": 2, "e,": 3, "e, ": 4}, [("e", ","), ("e,", " ")]
    )
    tokenizer = (
        Tokenizer.from_file(vocabulary_file(name))
        if name
        else Tokenizer(cross_word_bpe)
    )
    encode = text_encoder(tokenizer)
    fragments = [*"eAts' \n\t.,!#(-1éΣ😀 \x1ć", "<|endoftext|>", " the", "</w>"]

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(st.lists(st.sampled_from(fragments)).map("".join), max_size=4))
    def check_token_ids(texts):
        token_ids, offsets = encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert pa.ListArray.from_arrays(offsets, token_ids).to_pylist() == expected

    check_token_ids()


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS + [(4, "One")] * 40, []], ids=["odd", "empty"]
)
def test_packs_each_token_once_into_contiguous_sequences(documents, rows):
    tokenizer_file = vocabulary_file(PACKING_TOKENIZER)
    segments = pack_documents(
        documents(rows), tokenizer_file, end_id=1, window=512, pool_documents=5
    ).collect()

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = Counter()
    sequences = defaultdict(list)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected.update(
            (doc_id, start, len(ids), ids[start : start + 512].tobytes())
            for start in range(0, len(ids), 512)
        )
    assert (
        Counter(
            (segment.doc_id, segment.start, segment.doc_tokens, segment.ids)
            for segment in segments
        )
        == expected
    )

    for segment in segments:
        sequences[segment.sequence_id].append((segment.offset, segment.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= 512


def test_single_pool_is_optimal_and_multiple_pools_waste_at_most_one_sequence_each(
    documents,
):
    docs_df = documents(
        [(doc_id, generate_text(doc_id, 3 + doc_id % 90)) for doc_id in range(600)]
    )
    pack = partial(
        pack_documents,
        tokenizer_file=vocabulary_file(PACKING_TOKENIZER),
        end_id=1,
        window=256,
    )
    excess_sequences_expr = "count(DISTINCT sequence_id) - ceil(sum(length) / 256)"
    assert pack(docs_df).selectExpr(excess_sequences_expr).first()[0] == 0
    two_pool_df = pack(docs_df, pool_documents=300)
    assert two_pool_df.selectExpr(excess_sequences_expr).first()[0] <= 2
    assert_rows_equal(pack(docs_df.repartition(5), pool_documents=300), two_pool_df)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(frame):
    def to_bytes(*token_ids: int) -> bytes:
        return np.array(token_ids, "<u4").tobytes()

    rows = [
        (0, 2, 1, to_bytes(7)),
        (0, 0, 2, to_bytes(5, 6)),
        (1, 0, 2, to_bytes(8, 300)),
    ]
    segments_df = frame(
        rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    expected = [
        (0, 3, [0, 2], to_bytes(5, 6, 7, 9, 9, 9)),
        (1, 2, [0], to_bytes(8, 300)),
    ]
    assert_rows_equal(assemble_sequences(segments_df, pad_id=9, window=6), expected)
