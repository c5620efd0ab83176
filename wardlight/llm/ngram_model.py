"""A sharded n-gram language model and distributed text scoring.

A text is tokenized into words, with A to Z lowercased, followed by an end token. The model uses interpolated absolute
discounting. Each order stores its smoothed probabilities as log ratios to the next lower order, and each context
stores a backoff weight for unseen words. A token's log probability is thus a sum of one independent lookup per order.

The n-grams of each order are hash-partitioned by context into shards, each stored as a trie in the shared folder.
No task loads the whole model: n-gram queries are shuffled to the shards, and a task memory-maps one shard at a time.
Only two bounded tables are broadcast: the most frequent words, and the hot contexts that are too common for one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.llm.batches import (
    slice_by_size,
    slice_by_key,
    expand_run_lengths,
    map_batches,
    map_slices,
    lengths_to_offsets,
)
from wardlight.llm.corpus import select_id_and_text, repartition_if_small
from wardlight.llm.elias_fano import EliasFano
from wardlight.llm.ngram_trie import (
    RARE_WORD_FLAG,
    VALUE_GRID,
    Trie,
    mmap_arrays,
    write_arrays,
)
from wardlight.llm.words import hash_words, split_words
from wardlight.operators.joins import lookup_join
from wardlight.session import materialize
from wardlight.sources.files import qualify_path

# A payload packs ``size`` records for one shard of one order. ``lane`` is a salt that spreads a hot shard across tasks.
PARCEL = pa.schema(
    [
        *((name, pa.int64()) for name in ("order", "shard", "lane", "size")),
        ("records", pa.binary()),
    ]
)
PARCEL_COLUMNS = "order long, shard long, lane long, size long, records binary"
TOTALS = ("n_tokens", "n_known", "base_score", "score")
TOKENS_AT_ONCE = 1 << 20
SUMS_AT_ONCE = 1 << 19

# Owner keys and their totals, with one array row per metric in ``TOTALS``.
Sums = tuple[np.ndarray, np.ndarray]

# Additive smoothing constant for the baseline unigram model.
BASE_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class NgramModel:
    """Metadata, broadcast to every task, for a model whose shards are stored in ``folder``.

    ``frequent`` has three rows: the hash, rank and count of the most frequent words, sorted by hash. ``hot[k - 1]``
    also has three: the key, shard count and backoff of the order-``k`` contexts that span shards, sorted by key. The
    backoff, in units of ``VALUE_GRID``, is stored here because a shard may contain none of such a context's words.
    The hot contexts of one order are the frequent n-grams of the next lower order, so a fully trained model has
    ``order + 1`` of these tables.
    """

    folder: str
    discount: float
    order: int
    shards: int
    train_tokens: int
    vocabulary_size: int
    frequent: np.ndarray
    hot: tuple[np.ndarray, ...]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load a trained model from ``folder``."""
        folder = qualify_path(spark, folder)
        discount, sizes, frequent, *hot = mmap_arrays(f"{folder}/model.arrow")
        tables = frequent.reshape(3, -1), tuple(
            contexts.reshape(3, -1) for contexts in hot
        )
        return cls(folder, discount.item(), *sizes.tolist(), *tables)

    def save(self) -> None:
        sizes = np.array(
            [self.order, self.shards, self.train_tokens, self.vocabulary_size]
        )
        tables = [table.ravel() for table in (self.frequent, *self.hot)]
        write_arrays(
            f"{self.folder}/model.arrow", [np.array([self.discount]), sizes, *tables]
        )

    def path(self, order: int, shard: int, file_type: str) -> str:
        return f"{self.folder}/order-{order}/{shard}-{file_type}.arrow"

    def trie(self, order: int, shard: int) -> tuple[Trie, EliasFano]:
        """Load a shard's n-gram trie and cumulative counts."""
        counts, *arrays = mmap_arrays(self.path(order, shard, "trie"))
        return Trie.from_arrays(arrays, self.frequent.shape[1]), EliasFano(counts)

    def word_codes(self, hashes: np.ndarray) -> np.ndarray:
        """Encode frequent words by rank and all others by hash. Ranks take far less space in a shuffle."""
        return look_up(self.frequent[0], self.frequent[1], hashes, hashes)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard, partitioning by context and salting hot contexts with the last word."""
        keys = context_keys(ngrams[:-1])
        return (
            keys
            + context_keys(ngrams[-1:])
            % look_up(*self.hot[len(ngrams) - 1][:2], keys, 1)
        ) % self.shards

    def home_of(self, owners: np.ndarray) -> np.ndarray:
        """Return the shard where each text's partial scores are aggregated."""
        return context_keys(owners[None]) % self.shards

    def unigram_totals(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram contribution to each ``TOTALS`` metric for tokens with these training counts."""
        n_tokens = self.train_tokens
        n_outcomes = self.vocabulary_size + 1
        base_probs = (counts + BASE_PSEUDOCOUNT) / (
            n_tokens + BASE_PSEUDOCOUNT * n_outcomes
        )
        backoff_mass = (
            self.discount * self.vocabulary_size / n_tokens if n_tokens else 1
        )
        smoothed_probs = (
            np.maximum(counts - self.discount, 0) / max(n_tokens, 1)
            + backoff_mass / n_outcomes
        )
        return np.stack(
            [
                np.ones(len(counts)),
                counts > 0,
                np.log10(base_probs),
                np.log10(smoothed_probs),
            ]
        )

    def frequent_counts(self, ranks: np.ndarray) -> np.ndarray:
        counts_by_rank = np.empty(self.frequent.shape[1], np.int64)
        counts_by_rank[self.frequent[1]] = self.frequent[2]
        return counts_by_rank[ranks]

    def questions(self, owners: np.ndarray, ngrams: np.ndarray) -> Iterator[dict]:
        """Yield query payloads for every suffix of ``ngrams`` except frequent unigrams, which need no shard lookup.

        Queries for a hot n-gram are salted by owner key. Like the shard, the salt (``lane``) depends only on the
        query, so a retried task routes each query identically regardless of row order.
        """
        records = np.vstack([ngrams, owners])
        for order in range(1, len(ngrams) + 1):
            queries = (
                records[-2:, ngrams[-1] >= RARE_WORD_FLAG]
                if order == 1
                else records[-order - 1 :]
            )
            salts = queries[-1] % look_up(
                *self.hot[order][:2], context_keys(queries[:-1]), 1
            )
            yield from pack_payloads(order, queries, self.shard_of(queries[:-1]), salts)

    def answer(self, shard: int, ngrams: np.ndarray) -> np.ndarray:
        """Look up ``ngrams`` in a shard and return their order's contribution to each ``TOTALS`` metric."""
        trie, cumulative_counts = self.trie(len(ngrams), shard)
        contexts, leaves = trie.find(ngrams)
        is_seen = leaves >= 0
        is_context_only = (leaves < 0) & (contexts >= 0)
        if len(ngrams) == 1:
            return self.unigram_totals(
                cumulative_counts[leaves + 1] - cumulative_counts[np.maximum(leaves, 0)]
            )
        gain_codes, gains, backoff_codes, backoffs = mmap_arrays(
            self.path(len(ngrams), shard, "values")
        )
        totals = np.zeros((len(TOTALS), len(leaves)))
        totals[-1, is_seen] = gains[gain_codes[leaves[is_seen]]]
        totals[-1, is_context_only] = backoffs[backoff_codes[contexts[is_context_only]]]
        (hot_keys, _, hot_backoffs), is_absent = self.hot[len(ngrams) - 1], contexts < 0
        totals[-1, is_absent] = VALUE_GRID * look_up(
            hot_keys, hot_backoffs, context_keys(ngrams[:-1, is_absent]), 0
        )
        return totals


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each text, returning one ``doc_id, n_tokens, n_known, base_score, score`` row per input row.

    ``score`` is the base-10 log probability of the whole text. ``base_score`` is the same under a unigram
    model with additive smoothing, and ``n_known`` counts the tokens that were seen in training.

    A null or empty text is scored as just the end token, and long texts are not truncated. Rows with null or
    duplicate ids are each scored on their own text. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def build_queries(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = broadcast_model.value
        owners = batch["owner"].to_numpy()
        payloads = []
        hashes, ngram_batches = extract_ngram_batches(batch["text"], model.order)
        codes = model.word_codes(hashes)
        frequent_totals = np.zeros((len(TOTALS), len(codes)))
        frequent_totals[:, codes < RARE_WORD_FLAG] = model.unigram_totals(
            model.frequent_counts(codes[codes < RARE_WORD_FLAG])
        )
        for rows, ngrams in ngram_batches:
            payloads += model.questions(owners[rows], codes[ngrams])
            # Frequent unigrams are scored locally, and their totals are sent as order-0 payloads.
            totals = np.stack(
                [
                    np.bincount(rows, metric[ngrams[-1]], len(owners))
                    for metric in frequent_totals
                ]
            )
            payloads += pack_payloads(
                0, np.vstack([totals.view(np.int64), owners]), model.home_of(owners)
            )
        return pa.RecordBatch.from_pylist(payloads, PARCEL)

    texts = _with_owner_key(select_id_and_text(docs, id_column, text_column))
    doc_keys = materialize(texts.drop("text"))
    queries = map_slices(
        repartition_if_small(texts.drop("doc_id"), sized_like=docs),
        build_queries,
        PARCEL_COLUMNS,
    )
    scores = _aggregate_partial_scores(
        query_shards(
            queries,
            broadcast_model,
            lambda owners: broadcast_model.value.home_of(owners),
        )
    )
    by_owner = scores.unionByName(
        doc_keys.selectExpr("owner", "1 AS copies"), allowMissingColumns=True
    ).groupBy("owner")
    totals = by_owner.agg(
        *(F.expr(f"sum({name}) / sum(copies) AS {name}") for name in TOTALS)
    )
    return lookup_join(doc_keys, totals, "owner").selectExpr(
        "doc_id", "bigint(n_tokens)", "bigint(n_known)", "base_score", "score"
    )


def _with_owner_key(texts: DataFrame) -> DataFrame:
    """Add the ``owner`` key that joins scores back to their row. Only rows with the same id and text share a key.

    The key is the id when that is unique, since nearby ids compress well in a payload, and a hash otherwise.
    """
    duplicate_ids = materialize(texts.groupBy("doc_id").count().filter("count > 1"))
    owner_sql = (
        "IF(doc_id IS NULL OR count > 1, xxhash64(doc_id, text), doc_id) AS owner"
    )
    return lookup_join(texts, duplicate_ids, "doc_id", "left").selectExpr(
        "doc_id", owner_sql, "text"
    )


def query_shards(
    queries: DataFrame,
    model: Broadcast,
    partitioner: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Route query payloads to their shards, and return payloads of partial ``TOTALS`` with their owner keys.

    A text queries most shards, and the shard count grows with the corpus, so one row per text and shard would grow
    faster than the corpus. Instead, each task pre-aggregates across its shards and orders, and packs the sums for the
    ``shard`` that ``partitioner`` assigns to each owner. There are never more partial sums than queries.
    """

    def compute_partial_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[Sums]:
        for batch in batches:
            for group in slice_by_key(
                batch["shard"].to_numpy() << 8 | batch["order"].to_numpy()
            ):
                order, shard = (
                    batch[name][group.start].as_py() for name in ("order", "shard")
                )
                for chunk in slice_by_size(
                    batch["size"][group].to_numpy(), TOKENS_AT_ONCE // 2
                ):
                    records = unpack_payloads(
                        batch[group][chunk], 1 + (order or len(TOTALS))
                    )
                    totals = (
                        model.value.answer(shard, records[:-1])
                        if order
                        else records[:-1].view(np.float64)
                    )
                    run_starts = np.flatnonzero(
                        np.append(True, records[-1, 1:] != records[-1, :-1])
                    )
                    yield records[-1, run_starts], np.add.reduceat(
                        totals, run_starts, axis=1
                    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for owners, totals in _sum_by_owner(compute_partial_scores(batches)):
            payloads = pack_payloads(
                0, np.vstack([totals.view(np.int64), owners]), partitioner(owners)
            )
            yield pa.RecordBatch.from_pylist(list(payloads), PARCEL)

    partitioned = queries.repartition("shard", "lane").sortWithinPartitions(
        "shard", "order"
    )
    return map_batches(partitioned, score_partition, PARCEL_COLUMNS)


def unpack_partial_scores(batches: Iterable[pa.RecordBatch]) -> Iterator[Sums]:
    """Decode the payloads returned by :func:`query_shards` in chunks of bounded size."""
    for batch in batches:
        for chunk in slice_by_size(batch["size"].to_numpy(), SUMS_AT_ONCE):
            records = unpack_payloads(batch[chunk], 1 + len(TOTALS))
            yield records[-1], records[:-1].view(np.float64)


def _aggregate_partial_scores(partial_scores: DataFrame) -> DataFrame:
    """Shuffle and sum partial ``TOTALS`` by ``owner``. An owner has multiple rows only if a task's buffer filled up."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for owners, totals in _sum_by_owner(unpack_partial_scores(batches)):
            yield pa.record_batch([owners, *totals], ["owner", *TOTALS])

    partitioned = partial_scores.repartition("shard").sortWithinPartitions("shard")
    return map_batches(
        partitioned,
        aggregate_partition,
        ", ".join(["owner long", *(f"{name} double" for name in TOTALS)]),
    )


def _sum_by_owner(chunks: Iterable[Sums]) -> Iterator[Sums]:
    """Sum chunks by owner key, flushing the buffer when the distinct key count reaches half of ``SUMS_AT_ONCE``."""

    def merge_sums(buffer: list[Sums]) -> Sums:
        owners, totals = (np.concatenate(parts, axis=-1) for parts in zip(*buffer))
        owners, owner_indices = np.unique(owners, return_inverse=True)
        return owners, np.stack(
            [np.bincount(owner_indices, metric) for metric in totals]
        )

    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk[0])
        if size >= SUMS_AT_ONCE:
            buffer = [merge_sums(buffer)]
            size = len(buffer[0][0])
            if size >= SUMS_AT_ONCE // 2:
                yield buffer.pop()
                size = 0
    if size:
        yield merge_sums(buffer)


def extract_ngram_batches(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the distinct token hashes, and batches of each n-gram's text index and its indices into those hashes.

    An n-gram ends at every token. The end token is the empty string, whose hash is listed last. It also pads the start.
    """
    words, counts = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    token_stream = np.insert(
        encoded.indices.to_numpy(),
        np.repeat(lengths_to_offsets(counts), order),
        len(encoded.dictionary),
    )
    text_indices = expand_run_lengths(counts + 1)[0]

    def iter_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start in range(0, len(text_indices), TOKENS_AT_ONCE):
            rows = text_indices[start : start + TOKENS_AT_ONCE]
            ngram_starts = np.arange(start, start + len(rows)) + rows * (order - 1) + 1
            yield rows, token_stream[ngram_starts + np.arange(order)[:, None]]

    return (
        np.append(word_hashes(encoded.dictionary), word_hashes(pa.array([""]))),
        iter_batches(),
    )


def word_hashes(words: pa.Array) -> np.ndarray:
    return (hash_words(words) >> np.uint64(2)).view(np.int64) | RARE_WORD_FLAG


def context_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each n-gram. The empty n-gram hashes to 0."""
    keys = np.zeros(ngrams.shape[1], np.uint64)
    for codes in ngrams:
        keys = (keys + codes.astype(np.uint64) + np.uint64(1)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        keys ^= keys >> np.uint64(29)
    return (keys >> np.uint64(2)).view(np.int64)


def look_up(
    keys: np.ndarray,
    values: np.ndarray,
    query_keys: np.ndarray,
    default: np.ndarray | int,
) -> np.ndarray:
    """Look up ``query_keys`` in the sorted ``keys``, using hashing for small tables and binary search for large ones."""
    if len(keys) <= len(query_keys):
        positions = pc.index_in(query_keys, pa.array(keys))
        hits = np.flatnonzero(positions.is_valid())
        positions = positions.drop_null().to_numpy()
    else:
        sort_order = np.argsort(query_keys)
        positions = np.searchsorted(keys[:-1], query_keys[sort_order])
        is_hit = keys[positions] == query_keys[sort_order]
        hits = sort_order[is_hit]
        positions = positions[is_hit]
    result = np.full(len(query_keys), default)
    result[hits] = values[positions]
    return result


def pack_payloads(
    order: int, records: np.ndarray, shards: np.ndarray, salts: np.ndarray | int = 0
) -> Iterator[dict]:
    """Pack the columns of ``records`` into one compressed payload per shard and salt (``lane``).

    Most high-order bytes are zero, so the records compress well once transposed into byte planes.
    """
    partition_keys = pa.array(shards << 32 | salts).dictionary_encode()
    group_ids = partition_keys.indices.to_numpy().astype(
        np.min_scalar_type(len(partition_keys.dictionary))
    )
    sorted_records = records.take(np.argsort(group_ids, kind="stable"), axis=1).astype(
        "<i8", copy=False
    )
    byte_planes = sorted_records[..., None].view(np.uint8).transpose(0, 2, 1)
    offsets = lengths_to_offsets(np.bincount(group_ids)).tolist()
    for partition_key, start, stop in zip(
        partition_keys.dictionary.to_pylist(), offsets, offsets[1:]
    ):
        compressed = pa.compress(
            byte_planes[..., start:stop].copy(), "zstd", asbytes=True
        )
        yield dict(
            zip(
                PARCEL.names,
                (order, *divmod(partition_key, 1 << 32), stop - start, compressed),
            )
        )


def unpack_payloads(rows: pa.RecordBatch | pa.Table, n_fields: int) -> np.ndarray:
    """Decompress payloads into an array with ``n_fields`` rows and one column per record."""
    offsets = lengths_to_offsets(rows["size"].to_numpy())
    records = np.empty((n_fields, offsets[-1], 8), np.uint8)
    for start, stop, compressed in zip(offsets, offsets[1:], rows["records"]):
        if start < stop:
            byte_planes = pa.decompress(
                compressed.as_buffer(), 8 * n_fields * (stop - start), "zstd"
            )
            records[:, start:stop] = (
                np.frombuffer(byte_planes, np.uint8)
                .reshape(n_fields, 8, -1)
                .transpose(0, 2, 1)
            )
    return records.view("<i8")[..., 0]
