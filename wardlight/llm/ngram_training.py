"""Train the sharded n-gram model on all n-grams in a corpus, one order at a time."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import map_batches, map_slices, lengths_to_offsets
from wardlight.llm.corpus import repartition_if_small, sanitize_text
from wardlight.llm.elias_fano import EliasFano
from wardlight.llm.ngram_model import (
    PARCEL,
    PARCEL_COLUMNS,
    NgramModel,
    query_shards,
    context_keys,
    look_up,
    pack_payloads,
    extract_ngram_batches,
    unpack_payloads,
    unpack_partial_scores,
    word_hashes,
)
from wardlight.llm.ngram_trie import (
    RARE_WORD_FLAG,
    VALUE_GRID,
    Trie,
    quantize,
    write_arrays,
)
from wardlight.session import materialize, new_scratch_path
from wardlight.sources.files import qualify_path, exists

# To limit skew, a context is split across shards once its token count reaches the larger of these two shares.
HOT_SHARE_OF_SHARD = 1 / 8
HOT_SHARE_OF_CORPUS = 2.0**-20

# Each trie build emits lookup requests, plus counts for its hot contexts ("split") and the next order's ("common").
CONTEXT_COUNTS_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("key", "tokens", "words")])
)
REPORT_ARROW_SCHEMA = pa.schema(
    [*PARCEL, ("split", CONTEXT_COUNTS_TYPE), ("common", CONTEXT_COUNTS_TYPE)]
)
REPORT_COLUMNS = ", ".join(
    [
        PARCEL_COLUMNS,
        *(
            f"{name} array<struct<key: long, tokens: long, words: long>>"
            for name in ("split", "common")
        ),
    ]
)


def train_ngram_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    order: int = 2,
    discount: float = 0.75,
    frequent_words: int = 1 << 20,
    shard_tokens: int = 2_000_000,
    text_column: str = "text",
) -> NgramModel:
    """Train a model on all n-grams up to ``order`` and save it to ``folder``, which must not exist yet.

    No pruning or sampling is applied. ``frequent_words`` limits the broadcast size and ``shard_tokens`` limits task
    memory; neither affects probabilities beyond the one-byte quantization error. Words are identified by 62-bit hashes.

    A null or empty text adds one end token, and duplicate rows are counted each time. Empty input produces a model
    that treats every word as unknown.
    """
    spark = docs.sparkSession
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "The order must be positive, and the discount must lie between 0 and 1."
        )
    if folder and exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    texts = repartition_if_small(docs.select(sanitize_text(text_column).alias("text")))
    counts_by_word = map_slices(texts, _count_words, "word long, count long").groupBy(
        "word"
    )
    vocabulary = materialize(counts_by_word.agg(F.expr("sum(count) AS count")))
    num_tokens, vocab_size, frequent_table = _summarize_vocabulary(
        vocabulary, frequent_words
    )
    num_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(num_tokens / shard_tokens)
    )
    hot_threshold = math.ceil(
        max(
            1,
            HOT_SHARE_OF_SHARD * num_tokens / num_shards,
            HOT_SHARE_OF_CORPUS * num_tokens,
        )
    )

    # Unigrams have a single, empty context, which is spread across all shards.
    model_path = qualify_path(spark, folder or new_scratch_path(spark, "ngrams"))
    model = NgramModel(
        model_path,
        discount,
        1,
        num_shards,
        num_tokens,
        vocab_size,
        frequent_table,
        hot=(np.array([[0], [num_shards], [0]]),),
    )
    while True:
        model_bc = spark.sparkContext.broadcast(model)
        counts = (
            _build_word_payloads(vocabulary, model_bc)
            if model.order == 1
            else _build_ngram_payloads(texts, model_bc)
        )
        reports = materialize(_build_tries(counts, model_bc, hot_threshold))
        if model.order > 1:
            split_totals = _sum_shard_counts(reports, "split")
            _write_smoothed_probabilities(
                reports, model_bc, spark.sparkContext.broadcast(split_totals)
            )
            model = _with_hot_backoffs(model, *split_totals)
        model_bc.unpersist()
        model = replace(
            model, hot=(*model.hot, _next_hot_contexts(model, reports, hot_threshold))
        )
        if model.order == order:
            model.save()
            return model
        model = replace(model, order=model.order + 1)


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    hashes, ngram_batches = extract_ngram_batches(batch["text"], 1)
    counts = sum(
        np.bincount(ngrams[0], minlength=len(hashes)) for _, ngrams in ngram_batches
    )
    return pa.record_batch({"word": hashes, "count": counts})


def _summarize_vocabulary(
    vocabulary: DataFrame, frequent_words: int
) -> tuple[int, int, np.ndarray]:
    """Return the token count, vocabulary size and a table of up to ``frequent_words`` top words, with no global sort."""
    banded = vocabulary.selectExpr("*", "floor(4 * log2(count)) AS band")
    bands = sorted(
        banded.groupBy("band").agg(F.count("*"), F.sum("count")).collect(), reverse=True
    )
    cumulative_words = np.cumsum([size for _, size, _ in bands])
    top_bands = [
        band
        for (band, _, _), total in zip(bands, cumulative_words)
        if total <= frequent_words
    ]
    top_words = (
        banded.filter(f"band >= {top_bands[-1]}" if top_bands else "false")
        .drop("band")
        .toArrow()
        .sort_by("word")
    )
    hashes = top_words["word"].to_numpy()
    counts = top_words["count"].to_numpy()
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return (
        sum(band[2] for band in bands),
        sum(band[1] for band in bands),
        np.stack([hashes, ranks, counts]),
    )


def _build_word_payloads(vocabulary: DataFrame, model_bc: Broadcast) -> DataFrame:
    def pack_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.stack(
                [
                    model_bc.value.word_codes(batch["word"].to_numpy()),
                    batch["count"].to_numpy(),
                ]
            )
            yield pa.RecordBatch.from_pylist(
                list(pack_payloads(1, records, model_bc.value.shard_of(records[:1]))),
                PARCEL,
            )

    return map_batches(vocabulary, pack_word_counts, PARCEL_COLUMNS)


def _build_ngram_payloads(texts: DataFrame, model_bc: Broadcast) -> DataFrame:
    """Build payloads of the model's highest-order n-grams, pre-aggregating counts per slice before the shuffle."""

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, payloads = model_bc.value, []
        hashes, ngram_batches = extract_ngram_batches(batch["text"], model.order)
        codes, code_indices = np.unique(model.word_codes(hashes), return_inverse=True)
        for _, ngrams in ngram_batches:
            ngrams = code_indices[ngrams]
            ngram_ids = ngrams[0]
            for position_words in ngrams[1:]:
                _, ngram_ids, counts = np.unique(
                    ngram_ids << 32 | position_words,
                    return_inverse=True,
                    return_counts=True,
                )
            unique_indices = np.empty(len(counts), np.int64)
            unique_indices[ngram_ids] = np.arange(len(ngram_ids))
            unique_ngrams = codes[ngrams.take(unique_indices, axis=1)]
            payloads += pack_payloads(
                model.order,
                np.vstack([unique_ngrams, counts]),
                model.shard_of(unique_ngrams),
            )
        return pa.RecordBatch.from_pylist(payloads, PARCEL)

    return map_slices(texts, count_ngrams, PARCEL_COLUMNS)


def _build_tries(
    counts: DataFrame, model_bc: Broadcast, hot_threshold: int
) -> DataFrame:
    """Build and write each shard's trie. Return the shard reports and the lookup requests for (n-1)-grams."""

    def build_shard_trie(key: tuple[pa.Scalar, ...], payloads: pa.Table) -> pa.Table:
        model, shard = model_bc.value, key[0].as_py()
        records = unpack_payloads(payloads, model.order + 1)
        trie, leaves = Trie.build(records[:-1], model.frequent.shape[1])
        counts = np.bincount(leaves, records[-1]).astype(np.int64)
        del records, leaves
        cumulative_counts = EliasFano.encode(lengths_to_offsets(counts))
        write_arrays(
            model.path(model.order, shard, "trie"),
            [cumulative_counts.words, *trie.arrays()],
        )

        ngrams, contexts = trie.leaves()
        context_totals = _context_totals(ngrams, contexts, counts)
        split_totals = context_totals[:, np.isin(context_totals[0], model.hot[-1][0])]
        is_hot = counts >= hot_threshold
        hot_ngrams = [
            (key, count, 0)
            for key, count in zip(context_keys(ngrams[:, is_hot]), counts[is_hot])
        ]
        report = {
            "shard": shard,
            "split": list(zip(*split_totals.tolist())),
            "common": hot_ngrams,
        }
        requests = model.questions(shard << 32 | np.arange(len(counts)), ngrams[1:])
        return pa.Table.from_pylist([report, *requests], REPORT_ARROW_SCHEMA)

    all_shards = counts.sparkSession.range(model_bc.value.shards).selectExpr(
        "id AS shard", "0L AS size"
    )
    by_shard = counts.unionByName(all_shards, allowMissingColumns=True).groupBy("shard")
    return by_shard.applyInArrow(build_shard_trie, REPORT_COLUMNS)


def _write_smoothed_probabilities(
    reports: DataFrame, model_bc: Broadcast, split_totals_bc: Broadcast
) -> None:
    """Smooth each shard's counts with the lower-order probabilities and write the quantized values."""

    def smooth_shard(key: tuple[pa.Scalar, ...], responses: pa.Table) -> pa.Table:
        model, shard, (split_keys, *split_sums) = (
            model_bc.value,
            key[0].as_py(),
            split_totals_bc.value,
        )
        trie, cumulative_counts = model.trie(model.order, shard)
        (ngrams, contexts), counts = trie.leaves(), np.diff(cumulative_counts.decode())
        keys, *local_sums = _context_totals(ngrams, contexts, counts)
        token_counts, distinct_counts = (
            look_up(split_keys, global_sum, keys, local_sum)
            for global_sum, local_sum in zip(split_sums, local_sums)
        )

        lower_log_probs = np.zeros(len(counts))
        is_frequent = ngrams[-1] < RARE_WORD_FLAG
        lower_log_probs[is_frequent] = model.unigram_totals(
            model.frequent_counts(ngrams[-1, is_frequent])
        )[-1]
        for owner_ids, totals in unpack_partial_scores(responses.to_batches()):
            np.add.at(lower_log_probs, owner_ids & 0xFFFFFFFF, totals[-1])
        backoffs = model.discount * distinct_counts / token_counts
        prob_ratios = (counts - model.discount) / token_counts[
            contexts
        ] / 10**lower_log_probs + backoffs[contexts]
        values = [*quantize(np.log10(prob_ratios)), *quantize(np.log10(backoffs))]
        write_arrays(model.path(model.order, shard, "values"), values)
        return pa.table({"shard": [shard]})

    responses = query_shards(
        reports.filter("records IS NOT NULL").select(*PARCEL.names),
        model_bc,
        lambda owner_ids: owner_ids >> 32,
    )
    all_shards = reports.filter("records IS NULL").selectExpr("shard", "0L AS size")
    by_shard = responses.unionByName(all_shards, allowMissingColumns=True)
    by_shard.groupBy("shard").applyInArrow(smooth_shard, "shard long").count()


def _with_hot_backoffs(
    model: NgramModel,
    keys: np.ndarray,
    token_counts: np.ndarray,
    distinct_counts: np.ndarray,
) -> NgramModel:
    hot_keys, fanouts, _ = model.hot[-1]
    backoffs = np.rint(
        np.log10(model.discount * distinct_counts / token_counts) / VALUE_GRID
    ).astype(np.int64)
    return replace(
        model,
        hot=(
            *model.hot[:-1],
            np.stack([hot_keys, fanouts, look_up(keys, backoffs, hot_keys, 0)]),
        ),
    )


def _context_totals(
    ngrams: np.ndarray, contexts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each trie context's key and the numbers of tokens and distinct words that follow it."""
    distinct_counts = np.bincount(contexts)
    offsets = lengths_to_offsets(distinct_counts)
    return np.stack(
        [
            context_keys(ngrams[:-1, offsets[:-1]]),
            np.diff(lengths_to_offsets(counts)[offsets]),
            distinct_counts,
        ]
    )


def _sum_shard_counts(reports: DataFrame, column: str) -> np.ndarray:
    """Sum counts across shards into rows ``key, tokens, words``. Only hot keys are reported, so the size is bounded."""
    totals = (
        reports.selectExpr(f"inline({column})")
        .groupBy("key")
        .sum("tokens", "words")
        .toArrow()
        .sort_by("key")
    )
    return np.stack([column.to_numpy() for column in totals.columns])


def _next_hot_contexts(
    model: NgramModel, reports: DataFrame, hot_threshold: int
) -> np.ndarray:
    """Return the next order's hot contexts (frequent n-grams and start-of-text padding) with their shard fan-outs."""
    keys, token_counts, _ = _sum_shard_counts(reports, "common")
    fanouts = dict(
        zip(
            keys.tolist(),
            np.minimum(2 * token_counts // hot_threshold, model.shards).tolist(),
        )
    )
    padding = model.word_codes(word_hashes(pa.array([""] * model.order)))
    fanouts[context_keys(padding[:, None]).item()] = model.shards
    return np.array([(key, fanouts[key], 0) for key in sorted(fanouts)]).T
