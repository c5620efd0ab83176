"""Test the cuckoo filter against a Counter, and exact deduplication against a pure-Python group-by."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_DOCUMENTS, min_non_null_id
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_executed_plan,
    settings,
)
from wardlight.llm import corpus, cuckoo, exact_dedup
from wardlight.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)

WHITESPACE_DOCUMENTS = [
    (20, "a b"),
    (21, "a\t\r\n b"),
    (22, "a\x0b\x0cb"),
    (23, "a b "),
    (24, "a b"),
    (25, "A b"),
    (26, " "),
]


def digest(text: str | None) -> bytes:
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0d]+", " ", text or "").encode()
    ).digest()


@pytest.mark.parametrize(
    ("fingerprints", "max_kicks"), [(2**63, 200), (5, 200), (2**63, 3)]
)
def test_cuckoo_filter_matches_counter_despite_collisions_and_overflows(
    monkeypatch, fingerprints, max_kicks
):
    monkeypatch.setattr(cuckoo, "MAX_KICKS", max_kicks)
    rng, index, expected = np.random.default_rng(1), cuckoo.CuckooFilter(), Counter()
    keys = rng.integers(0, [2**63, fingerprints, 2**63, 2**63], (3000, 4), np.uint64)
    keys[1, :2] = keys[0, :2]
    for _ in range(12):
        added = np.append(rng.integers(0, 3000, 700), [0, 1])
        removed = rng.integers(0, 3000, 400)
        index.insert(keys[added], np.ones(len(added), np.int64))
        index.delete(keys[removed], np.ones(len(removed), np.int64))
        expected = expected + Counter(added.tolist()) - Counter(removed.tolist())
        slots = index.find(keys)
        assert np.where(slots < 0, 0, index.copies[slots]).tolist() == [
            expected[key] for key in range(3000)
        ]
        assert np.count_nonzero(index.fingerprints) == len(expected)


def test_digest_index_tracks_insertions_and_deletions(documents):
    def make_docs(*texts: str):
        return documents([(None, text) for text in texts])

    numbers = [str(number) for number in range(300)]
    initial_index = DigestIndex.empty(make_docs().sparkSession, 0).insert(
        make_docs("a", "a", "b", "c")
    )
    updated_index = initial_index.delete(make_docs("a", "b", "b", "never seen")).insert(
        make_docs("c", *numbers)
    )
    probes_df = make_docs("a", "a", "b", "c", "299", "never seen")
    assert_rows_equal(
        initial_index.probe(probes_df),
        [(digest("a"), 2), (digest("b"), 1), (digest("c"), 1)],
    )
    assert_rows_equal(
        updated_index.probe(probes_df),
        [(digest("a"), 1), (digest("c"), 2), (digest("299"), 1)],
    )


@pytest.mark.parametrize("broadcast_hits", [exact_dedup.MAX_BROADCAST_HITS, 0])
def test_assigns_every_row_to_its_duplicate_group(
    documents, either_route, monkeypatch, broadcast_hits
):
    monkeypatch.setattr(exact_dedup, "MAX_BROADCAST_HITS", broadcast_hits)
    rows = (
        EDGE_CASE_DOCUMENTS
        + WHITESPACE_DOCUMENTS
        + [(1000 + i, "the same") for i in range(3000)]
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[digest(text)].append(doc_id)
    expected = [
        (doc_id, keep_id, len(ids), doc_id == keep_id, key)
        for key, ids in groups.items()
        for keep_id in [min_non_null_id(ids)]
        for doc_id in ids
    ]
    assert_rows_equal(find_exact_duplicates(documents(rows)).drop("row_key"), expected)


def test_hash_collisions_do_not_merge_distinct_texts(documents, monkeypatch):
    original_sha2 = F.sha2
    monkeypatch.setattr(
        F, "sha2", lambda column, bits: original_sha2(F.left(column, F.lit(1)), bits)
    )
    result_df = find_exact_duplicates(documents([(1, "ab"), (2, "ac"), (3, "ab")]))
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "group_size"),
        [(1, 1, 2), (2, 2, 1), (3, 1, 2)],
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS + WHITESPACE_DOCUMENTS, []], ids=["odd", "empty"]
)
def test_keeps_one_row_per_text_and_preserves_columns(documents, rows):
    deduped_df = drop_exact_duplicates(documents(rows))
    assert deduped_df.columns == documents([]).columns
    assert sorted(digest(row.text) for row in deduped_df.collect()) == sorted(
        {digest(text) for _, text in rows}
    )


@pytest.mark.parametrize(
    ("broadcast_keys", "shuffles"), [(corpus.MAX_BROADCAST_KEYS, 0), (0, 2)]
)
def test_dedup_shuffles_each_join_side_at_most_once(
    spark, frame, monkeypatch, broadcast_keys, shuffles
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", broadcast_keys)
    with settings(spark, NO_BROADCAST_CONF):
        deduped_df = drop_exact_duplicates(
            frame(WHITESPACE_DOCUMENTS, "id int, body string"),
            id_column="id",
            text_column="body",
        )
        assert (
            get_executed_plan(deduped_df).count("Exchange hashpartitioning") == shuffles
        )
    assert_rows_equal(deduped_df, WHITESPACE_DOCUMENTS[:1] + WHITESPACE_DOCUMENTS[3:])
