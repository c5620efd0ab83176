"""Byte-level byte-pair encoding (BPE), implemented as a binary tree reduction.

Encodings form a monoid: the encoding of ``x + y`` is derived from those of ``x`` and ``y`` by re-encoding a window
around their boundary. A local check proves that the window is wide enough. A token sequence is the encoding of its
bytes if and only if every adjacent pair is the encoding of its own bytes, because the first merge across any
boundary would also occur with those two tokens alone. So once re-encoding leaves the window's first and last tokens
unchanged, every pair outside it comes from the original encodings, and no token outside it can change.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from wardlight.functions.quoting import quote_identifier
from wardlight.llm.batches import (
    SLICE_BYTES,
    slice_by_size,
    map_batches,
    map_slices,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from wardlight.llm.corpus import select_id_and_text, repartition_if_small
from wardlight.llm.words import ChunkedEncoder

# Standard pre-tokenization pattern for byte-level BPE. Tokens never span two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODED = "doc_id long, token_ids array<int>"
DECODED = f"{ENCODED}, decoded binary"

SPLIT_CHARACTERS = 1 << 16
LEAF_BYTES = 4
SHORT_BYTES = 64
LEAF_TOKENS = 4096
CACHED_NODES = 1 << 17
CACHED_NODE_BYTES = 9
MAX_VOCABULARY = 1 << 21

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_texts(
    docs_df: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    with_decoded: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row of ``docs_df`` into a ``doc_id, token_ids`` row, without a shuffle.

    ``with_decoded`` also adds the output of :func:`decode_tokens` in the same task, which avoids serializing the
    token ids to Python a second time.

    Null or empty text produces no tokens, long text is not truncated, and null or duplicate document ids are passed
    through. There are no special tokens. Merges of equal rank are applied leftmost first.
    """
    ranks_broadcast = _broadcast_ranks(docs_df, ranks)

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = _get_cached_encoder(ranks_broadcast)(batch["text"])
        encoded = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "token_ids": pa.ListArray.from_arrays(offsets, ids),
            }
        )
        return (
            _append_decoded_column(encoded, ranks_broadcast)
            if with_decoded
            else encoded
        )

    return map_slices(
        repartition_if_small(select_id_and_text(docs_df, id_column, text_column)),
        encode_batch,
        DECODED if with_decoded else ENCODED,
    )


def decode_tokens(
    encoded_df: DataFrame,
    ranks: Mapping[bytes, int],
    *,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode each row of ``encoded_df`` into a ``doc_id, token_ids, decoded`` row.

    ``decoded`` is binary because a token sequence may end mid-character. It is empty if the token array is null or
    empty, and null if the array contains a null or an out-of-vocabulary id.
    """
    ranks_broadcast = _broadcast_ranks(encoded_df, ranks)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.list_value_length(batch["token_ids"]).to_numpy(), SLICE_BYTES // 4
            ):
                yield _append_decoded_column(batch[row_slice], ranks_broadcast)

    token_ids_df = encoded_df.select(
        F.col(quote_identifier(id_column)).cast("long").alias("doc_id"),
        F.coalesce(F.col(quote_identifier(ids_column)), F.array())
        .cast("array<int>")
        .alias("token_ids"),
    )
    return map_batches(token_ids_df, decode_batches, DECODED)


def build_text_encoder(ranks: Mapping[bytes, int]) -> ChunkedEncoder:
    """Build an encoder for text arrays that runs the tree reduction once per distinct word."""
    encode = TreeEncoder(ranks).encode
    return ChunkedEncoder(
        lambda chunks: pa.array(
            [array("i", encode(chunk)).tobytes() for chunk in chunks], pa.large_binary()
        )
    )


class TreeEncoder:
    """Divide-and-conquer BPE encoder. Short nodes recur across words, so their encodings are cached."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._tokens = _tokens_by_id(ranks)
        self._nodes: dict[bytes, Tokens] = {}
        # This regex engine matches the same letters and digits as tiktoken; the regex package uses newer Unicode data.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids. Pre-tokenized pieces that are already in the vocabulary skip merging."""
        ids = []
        for match, _ in self._matches(text):
            piece = match.encode()
            ids += (self._ranks[piece],) if piece in self._ranks else self.reduce(piece)
        return ids

    def reduce(self, data: bytes, memo: dict[bytes, Tokens] | None = None) -> Tokens:
        """Recursively encode both halves of ``data`` and join the results.

        On long repetitive input, every join re-encodes an entire half. The subtrees also repeat, so ``memo``
        caches those already encoded in this tree.
        """
        if len(data) <= LEAF_BYTES:
            return self._nodes.get(data) or self.merge(data)
        memo = {} if memo is None else memo
        if not (tokens := self._nodes.get(data) or memo.get(data)):
            left = data[: len(data) // 2]
            right = data[len(data) // 2 :]
            tokens = self._remember(
                data, self.join(self.reduce(left, memo), self.reduce(right, memo))
            )
            if len(data) > SHORT_BYTES:
                memo[data] = tokens
        return tokens

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings (the monoid operation), widening the window until both end tokens are stable."""
        if not left or not right:
            return left + right
        left_width = right_width = 1
        while True:
            old_tokens = left[-left_width:] + right[:right_width]
            window = b"".join([self._tokens[token] for token in old_tokens])
            new_tokens = self._nodes.get(window) or self.merge(window)
            left_stable = left_width >= len(left) or new_tokens[0] == old_tokens[0]
            right_stable = right_width >= len(right) or new_tokens[-1] == old_tokens[-1]
            if left_stable and right_stable:
                return left[:-left_width] + new_tokens + right[right_width:]
            left_width = left_width if left_stable else 2 * left_width
            right_width = right_width if right_stable else 2 * right_width

    def merge(self, data: bytes) -> Tokens:
        """Encode a leaf or window with standard BPE: merge the lowest-ranked pair until no merges remain."""
        if len(data) > SHORT_BYTES:
            return self._merge_long(data)
        get_rank = self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(data[i : i + 2], MAX_VOCABULARY) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) < MAX_VOCABULARY:
            i = pair_ranks.index(min_rank)
            merged = parts[i] = self._tokens[min_rank]
            del parts[i + 1], pair_ranks[i]
            if i:
                pair_ranks[i - 1] = get_rank(parts[i - 1] + merged, MAX_VOCABULARY)
            if i < len(pair_ranks):
                pair_ranks[i] = get_rank(merged + parts[i + 1], MAX_VOCABULARY)
        return self._remember(data, tuple(map(get_rank, parts)))

    def _matches(self, text: str) -> Iterator[tuple[str, tuple[int, int]]]:
        """Pre-tokenize in chunks to bound memory usage. Later text can only affect a chunk's last two matches."""
        start, chunk_size = 0, SPLIT_CHARACTERS
        while start + chunk_size < len(text):
            stable_matches = self._split(text[start : start + chunk_size])[:-2]
            yield from stable_matches
            start += sum(len(match) for match, _ in stable_matches)
            chunk_size = SPLIT_CHARACTERS if stable_matches else 2 * chunk_size
        yield from self._split(text[start:])

    def _merge_long(self, data: bytes) -> Tokens:
        """Encode an unusually long window like :meth:`merge`, using a heap of candidate merges."""
        stop_by_start = dict(pairwise(range(len(data) + 1)))
        start_by_stop = {stop: start for start, stop in stop_by_start.items()}
        candidates = []

        def push_candidate(start: int | None, stop: int | None) -> None:
            if (
                start is not None
                and stop is not None
                and (rank := self._ranks.get(data[start:stop])) is not None
            ):
                heappush(candidates, (rank, start, stop))

        for start in range(len(data) - 1):
            push_candidate(start, start + 2)
        while candidates:
            _, start, stop = heappop(candidates)
            if stop_by_start.get(boundary := stop_by_start.get(start)) == stop:
                del stop_by_start[boundary], start_by_stop[boundary]
                stop_by_start[start], start_by_stop[stop] = stop, start
                push_candidate(start_by_stop.get(start), stop)
                push_candidate(start, stop_by_start.get(stop))
        return tuple(
            self._ranks[data[start:stop]] for start, stop in stop_by_start.items()
        )

    def _remember(self, data: bytes, tokens: Tokens) -> Tokens:
        if len(data) <= CACHED_NODE_BYTES:
            if len(self._nodes) >= CACHED_NODES:
                self._nodes.clear()
            self._nodes[data] = tokens
        return tokens


def _append_decoded_column(batch: pa.RecordBatch, ranks: Broadcast) -> pa.RecordBatch:
    tokens = _get_cached_tokens(ranks)
    id_lists = batch["token_ids"]
    unknown_id = len(tokens) - 1
    ids = np.minimum(
        pc.list_flatten(id_lists).fill_null(unknown_id).to_numpy().view(np.uint32),
        unknown_id,
    )
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    texts = [_decode_ids(tokens, ids[start:stop]) for start, stop in pairwise(offsets)]
    return batch.append_column("decoded", pa.array(texts, pa.binary()))


def _decode_ids(tokens: pa.Array, ids: np.ndarray) -> bytes | None:
    """Recursively decode both halves of ``ids`` and concatenate the results."""
    if len(ids) <= LEAF_TOKENS:
        leaf = pc.take(tokens, ids)
        return None if leaf.null_count else get_bytes_and_offsets(leaf)[0].tobytes()
    left = _decode_ids(tokens, ids[: len(ids) // 2])
    right = _decode_ids(tokens, ids[len(ids) // 2 :])
    return None if left is None or right is None else left + right


def _tokens_by_id(ranks: Mapping[bytes, int]) -> list[bytes | None]:
    tokens = {rank: token for token, rank in ranks.items()}
    return list(map(tokens.get, range(max(tokens) + 1)))


def _broadcast_ranks(rows: DataFrame, ranks: Mapping[bytes, int]) -> Broadcast:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "A byte-level vocabulary needs a token for each of the 256 bytes."
        )
    if len(set(ranks.values())) < len(ranks) or not all(
        0 <= rank < MAX_VOCABULARY for rank in ranks.values()
    ):
        raise ValueError(
            f"Ranks must be distinct and lie between 0 and {MAX_VOCABULARY - 1}."
        )
    return rows.sparkSession.sparkContext.broadcast(dict(ranks))


@lru_cache(maxsize=1)
def _get_cached_encoder(ranks: Broadcast) -> ChunkedEncoder:
    """Return the worker's encoder, reused so that its caches stay warm across tasks."""
    return build_text_encoder(ranks.value)


@lru_cache(maxsize=1)
def _get_cached_tokens(ranks: Broadcast) -> pa.Array:
    """Return token bytes indexed by id, with a trailing null entry for unknown ids."""
    return pa.array([*_tokens_by_id(ranks.value), None], pa.large_binary())
