"""Test Elias-Fano encoding, the trie and the sharded n-gram model against array- and dict-based references."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS
from tests.support import assert_rows_equal
from wardlight.llm import ngram_model
from wardlight.llm.batches import map_batches
from wardlight.llm.elias_fano import EliasFano
from wardlight.llm.ngram_model import NgramModel, score_texts
from wardlight.llm.ngram_training import train_ngram_model
from wardlight.llm.ngram_trie import RARE_WORD_FLAG, Trie, mmap_arrays, write_arrays


def extract_ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [b""] * (order - 1) + (text or "").encode().lower().split() + [b""]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def reference_scores(
    training_rows: list[tuple], rows: list[tuple], order: int
) -> list[tuple]:
    counts = Counter(
        ngram[i:]
        for _, text in training_rows
        for ngram in extract_ngrams(text, order)
        for i in range(order)
    )
    context_totals = Counter()
    distinct_successors = Counter(ngram[:-1] for ngram in counts)
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count

    def probability(ngram: tuple) -> float:
        backoff_prob = (
            probability(ngram[1:]) if ngram[1:] else 1 / (distinct_successors[()] + 1)
        )
        context = ngram[:-1]
        smoothed = (
            max(counts[ngram] - 0.75, 0)
            + 0.75 * distinct_successors[context] * backoff_prob
        )
        return (
            smoothed / context_totals[context]
            if context_totals[context]
            else backoff_prob
        )

    def compute_metrics(ngram: tuple) -> np.ndarray:
        unigram_prob = (counts[ngram[-1:]] + 0.1) / (
            context_totals[()] + 0.1 * (distinct_successors[()] + 1)
        )
        return np.array(
            [
                1,
                counts[ngram[-1:]] > 0,
                math.log10(unigram_prob),
                math.log10(probability(ngram)),
            ]
        )

    return [
        (doc_id, *sum(map(compute_metrics, extract_ngrams(text, order))))
        for doc_id, text in rows
    ]


def sort_by_id_and_length(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: (str(row[0]), row[1], row[3]))


@pytest.mark.parametrize(
    ("count", "largest"),
    [(0, 9), (1, 1), (64, 1), (500, 40), (500, 10**5), (3000, 2**62)],
)
def test_elias_fano_access_and_search_match_numpy(count, largest):
    rng = np.random.default_rng(count)
    values = np.sort(rng.integers(0, largest, count))
    encoded = EliasFano(EliasFano.encode(values).words)
    assert np.array_equal(encoded.decode(), values) and np.array_equal(
        encoded[np.arange(count)], values
    )
    probes = np.concatenate(
        [values, values + 1, rng.integers(0, largest, 200), [0, 2**62]]
    )
    index, is_equal = encoded.successor(probes)
    assert np.array_equal(index, np.searchsorted(values, probes)) and np.array_equal(
        is_equal, np.isin(probes, values)
    )
    assert (
        64 * len(encoded.words)
        <= count * (4.5 + math.log2(1 + largest / max(count, 1))) + 512
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_memory_mapped_trie_finds_only_indexed_ngrams(tmp_path, order):
    rng = np.random.default_rng(order)
    word_ids = [
        *range(6),
        RARE_WORD_FLAG + 5,
        RARE_WORD_FLAG + 2**61,
        RARE_WORD_FLAG + 77,
        6,
    ]
    ngrams = rng.choice(word_ids[:-2], (order, 40))
    probes = rng.choice(word_ids, (order, 3000))
    original_trie, leaves = Trie.build(ngrams, frequent_words=7)
    write_arrays(uri := f"file:{tmp_path}/a b%/trie", original_trie.arrays())
    allocated_before = pa.total_allocated_bytes()
    trie = Trie.from_arrays(mmap_arrays(uri), frequent_words=7)
    assert pa.total_allocated_bytes() <= allocated_before

    assert np.array_equal(trie.leaves()[0][:, leaves], ngrams)
    leaf_by_ngram = dict(zip(map(tuple, ngrams.T), leaves))
    contexts, matched_leaves = trie.find(probes)
    assert matched_leaves.tolist() == [
        leaf_by_ngram.get(tuple(ngram), -1) for ngram in probes.T
    ]
    assert (contexts >= 0).tolist() == [
        tuple(ngram[:-1]) in {key[:-1] for key in leaf_by_ngram} for ngram in probes.T
    ]


@pytest.mark.parametrize(
    ("order", "frequent_words", "trained"),
    [(1, 0, 9), (2, 1 << 20, 99), (2, 20, 99), (3, 20, 9), (2, 20, 0)],
)
def test_scores_match_reference_model(documents, order, frequent_words, trained):
    rows = [(10, "ta ne " * 3000), *EDGE_CASE_DOCUMENTS]
    training_df = documents(rows[:trained])
    model = train_ngram_model(
        training_df, order=order, frequent_words=frequent_words, shard_tokens=15_000
    )
    actual = sort_by_id_and_length(score_texts(documents(rows), model).collect())
    expected = sort_by_id_and_length(reference_scores(rows[:trained], rows, order))
    for row, (doc_id, *exact_metrics, score) in zip(actual, expected, strict=True):
        assert row.doc_id == doc_id and list(row[1:4]) == pytest.approx(
            exact_metrics, rel=1e-9
        )
        assert row.score == pytest.approx(
            score, abs=1e-6 + 0.015 * (order - 1) * exact_metrics[0]
        )


def test_rows_with_skewed_or_null_ids_are_scored_independently(documents, either_route):
    rows = [([None, 1, i][i % 3], "ta " * (i % 7)) for i in range(3000)]
    model = train_ngram_model(documents(rows), order=1)
    expected = [(doc_id, len(text.split()) + 1) for doc_id, text in rows]
    assert_rows_equal(
        score_texts(documents(rows), model).select("doc_id", "n_tokens"), expected
    )


def test_scoring_does_not_fan_out_rows_per_text_and_shard(documents, monkeypatch):
    rng = np.random.default_rng(0)
    intermediate_dfs = []
    rows = [
        (doc_id, " ".join(f"w{word}" for word in rng.integers(0, 300, 60)))
        for doc_id in range(400)
    ]
    model = train_ngram_model(documents(rows), shard_tokens=800)

    def spy_map_batches(*args):
        intermediate_dfs.append(map_batches(*args))
        return intermediate_dfs[-1]

    monkeypatch.setattr(ngram_model, "map_batches", spy_map_batches)
    assert_rows_equal(
        score_texts(documents(rows), model).select("doc_id", "n_tokens"),
        [(doc_id, 61) for doc_id, _ in rows],
    )
    assert model.shards > 30 and max(df.count() for df in intermediate_dfs) <= len(rows)


@pytest.mark.parametrize("owners", [5, 1000])
def test_partial_aggregation_preserves_totals_with_small_buffer(monkeypatch, owners):
    monkeypatch.setattr(ngram_model, "SUMS_AT_ONCE", 64)
    rng = np.random.default_rng(owners)
    residual = np.zeros((owners, 4))
    batches = [
        (rng.integers(0, owners, 30), rng.integers(1, 9, (4, 30)).astype(float))
        for _ in range(50)
    ]
    partial_sums = list(ngram_model._sum_by_owner(batches))
    for sign, parts in ((1, batches), (-1, partial_sums)):
        for ids, totals in parts:
            np.add.at(residual, ids, sign * totals.T)
    assert not residual.any() and max(len(ids) for ids, _ in partial_sums) < 64 + 30


def test_saved_model_loads_and_spreads_hot_context_across_shards(
    spark, documents, tmp_path
):
    successors = [f"w{i}" for i in range(400)]
    training_df = documents(
        [(doc_id, f"the {word} the w1") for doc_id, word in enumerate(successors)]
    )
    train_ngram_model(training_df, str(tmp_path / "model"), frequent_words=10)
    with pytest.raises(FileExistsError):
        train_ngram_model(training_df, str(tmp_path / "model"))

    model = NgramModel.load(spark, str(tmp_path / "model"))
    shard_sizes = [len(model.trie(2, shard)[1]) for shard in range(model.shards)]
    assert max(shard_sizes) < 1.5 * np.mean(shard_sizes)
    assert score_texts(documents([]), model).isEmpty()
    assert_rows_equal(
        score_texts(training_df.repartition(3), model), score_texts(training_df, model)
    )
