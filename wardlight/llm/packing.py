"""Pack documents into training sequences using the minimum bin slack heuristic.

A document is split only if it is longer than the context window. Each full window becomes its own sequence, and the
remainders of different documents are packed together. Each shared sequence starts with the longest unassigned
remainder and is then filled with the subset of the rest that leaves the least slack. See Gupta and Ho, "A New
Heuristic Algorithm for the One-Dimensional Bin-Packing Problem" (1999).

Token ids are stored as binary values of little-endian 32-bit integers, the layout that training loaders memory-map.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlight.llm.batches import (
    to_binary_array,
    expand_run_lengths,
    map_slices,
    lengths_to_offsets,
    release_memory,
)
from wardlight.llm.corpus import select_id_and_text, repartition_if_small
from wardlight.llm.tokenizing import TextEncoder, text_encoder

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
SEQUENCES_PER_POOL = 1 << 32
MAX_TOKENIZER_BYTES = 64 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 2048,
    pool_documents: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each row of ``docs``, append ``end_id``, and assign every token to one position in a sequence.

    Returns one row per piece: ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``,
    ``ids``, ``sequence_id`` (unique but not consecutive) and ``offset`` (in the sequence, contiguous from 0).

    Pieces are hash-partitioned into pools of about ``pool_documents`` remainders, which are packed independently. This
    mixes the sources, bounds task memory, and makes the result independent of input partitioning and task retries.

    A null or empty text produces only the end id. Rows with null or duplicate ids are packed normally, without
    deduplication. Ties between pieces of equal length are broken by id. Empty input produces no pieces.
    """
    if window < 1 or pool_documents < 1:
        raise ValueError("The window and the pool size must be positive.")
    if Path(tokenizer_file).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{tokenizer_file} is too large to be a tokenizer.")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = _get_cached_encoder(definition)(batch["text"])
        doc_tokens = np.diff(offsets) + 1
        row_indices, piece_indices = expand_run_lengths(-(-doc_tokens // window))
        lengths = np.minimum(doc_tokens[row_indices] - piece_indices * window, window)
        pieces = to_binary_array(
            np.insert(token_ids, offsets[1:], end_id), lengths_to_offsets(lengths)
        ).cast(pa.binary())
        columns = [
            batch["doc_id"].take(row_indices),
            piece_indices * window,
            lengths,
            doc_tokens[row_indices],
            pieces,
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def pack_pool(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _get_cached_encoder.cache_clear()
        release_memory()
        next_id = key[0].as_py() * SEQUENCES_PER_POOL
        for pieces in _iter_packing_batches(batches, window, 2 * pool_documents):
            sequence_indices, offsets = pack_minimum_slack(
                pieces["length"].to_pylist(), window
            )
            packed = pieces.drop_columns("pool").append_column(
                "sequence_id", pa.array(next_id + sequence_indices)
            )
            yield packed.append_column("offset", pa.array(offsets))
            next_id += int(sequence_indices.max()) + 1

    texts = select_id_and_text(docs, id_column, text_column)
    num_pools = max(1, math.ceil(texts.count() / pool_documents))
    pieces = map_slices(
        repartition_if_small(texts), tokenize_and_split, PIECE_SCHEMA
    ).selectExpr("*", f"pmod(xxhash64(doc_id, start, ids), {num_pools}) pool")
    sorted_pieces = pieces.repartition("pool").sortWithinPartitions(
        "pool", "doc_id", "start", "doc_tokens", "ids"
    )
    return sorted_pieces.groupBy("pool").applyInArrow(
        pack_pool, f"{PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id, n_tokens, piece_offsets, ids``.

    ``ids`` is padded to the window size unless its length is a power of two. ``piece_offsets`` marks where the
    attention mask should reset. The size of each group is bounded by the window.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr("array_sort(collect_list(struct(offset, ids))) AS pieces"),
    )
    pad_length_sql = f"IF(bit_count(n_tokens) = 1, 0, {window} - n_tokens)"
    padding_sql = (
        f"repeat('{pad_id.to_bytes(4, 'little').hex()}', int({pad_length_sql}))"
    )
    content_sql = "array_join(transform(pieces, piece -> hex(piece.ids)), '')"
    return sequences.selectExpr(
        "sequence_id",
        "n_tokens",
        "pieces.offset AS piece_offsets",
        f"unhex({content_sql} || {padding_sql}) AS ids",
    )


def pack_minimum_slack(
    lengths: Sequence[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items into bins and return each item's zero-based bin index and offset within that bin."""
    items_by_length = defaultdict(deque)
    for item, length in enumerate(lengths):
        items_by_length[length].append(item)
    remaining_counts = Counter(lengths)
    available_lengths = sorted(items_by_length)
    bins, offsets = np.empty((2, len(lengths)), np.int64)

    bin_index = 0
    while available_lengths:
        longest, offset = available_lengths[-1], 0
        remaining_counts[longest] -= 1
        selected_counts = solve_subset_sum(
            capacity - longest, available_lengths, remaining_counts
        )
        remaining_counts.subtract(selected_counts)
        for length in [longest, *selected_counts.elements()]:
            item = items_by_length[length].popleft()
            bins[item], offsets[item] = bin_index, offset
            offset += length
            if not items_by_length[length]:
                del available_lengths[bisect_right(available_lengths, length) - 1]
        bin_index += 1
    return bins, offsets


def solve_subset_sum(
    capacity: int, lengths: Sequence[int], available_counts: Counter[int]
) -> Counter[int]:
    """Return the item count per length that maximizes the total within ``capacity``. ``lengths`` must be ascending.

    Bit ``s`` of an integer bitset marks the sum ``s`` as reachable. Equal-length items are added in groups of 1, 2, 4
    and so on. Long items are tried first and an exact fit ends the search, which saves short items for later bins.
    """
    reachable_sums = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for index in reversed(range(bisect_right(lengths, capacity))):
        length = lengths[index]
        remaining = min(available_counts[length], capacity // length)
        group_size = 1
        while remaining:
            group_size = min(group_size, remaining)
            history.append((reachable_sums, length, group_size))
            reachable_sums = (
                reachable_sums | reachable_sums << length * group_size
            ) & capacity_mask
            remaining = remaining - group_size
            group_size = 2 * group_size
        if reachable_sums >> capacity:
            break

    total = reachable_sums.bit_length() - 1
    selected_counts = Counter()
    for previous_sums, length, group_size in reversed(history):
        if not previous_sums >> total & 1:
            selected_counts[length] += group_size
            total -= length * group_size
    return selected_counts


def _iter_packing_batches(
    batches: Iterator[pa.RecordBatch], window: int, max_remainders: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of pieces to pack together. Full windows are emitted immediately; only remainders are buffered."""
    buffered = []
    for batch in batches:
        is_full = batch["length"].to_numpy() == window
        if is_full.any():
            yield batch.filter(is_full)
        remainders = pa.concat_batches([*buffered, batch.filter(~is_full)])
        while len(remainders) > max_remainders:
            yield remainders[:max_remainders]
            remainders = remainders[max_remainders:]
        buffered = [remainders] if len(remainders) else []
    yield from buffered


@lru_cache(maxsize=1)
def _get_cached_encoder(definition: Broadcast) -> TextEncoder:
    """Return this worker's encoder, reused so that its cache stays warm across tasks until packing begins."""
    return text_encoder(Tokenizer.from_str(definition.value))
