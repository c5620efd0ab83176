"""A compact n-gram trie and its memory-mapped file storage.

See Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets" (2017). Each level stores the last
word of its nodes, grouped by parent and sorted. Words are offset by the last value of the previous context, which
makes the whole level a monotonic sequence. The pointers between levels are also monotonic, so both are Elias-Fano
encoded, and a child is found by a successor search starting from its context's base value.

N-grams are arrays with one row per word position. Frequent words are encoded by rank and rare words by hash.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from wardlight.llm.elias_fano import EliasFano

# This bit is set in every word hash, which distinguishes hashes from ranks.
RARE_WORD_FLAG = 1 << 62
QUANTIZATION_LEVELS = 256
# Stored values are multiples of this step, so their sums do not depend on summation order.
VALUE_GRID = 2.0**-16


@dataclass(frozen=True)
class Trie:
    """A trie of n-grams of one order. A rare word's local id is ``frequent_words`` plus its index in ``rare_words``."""

    frequent_words: int
    rare_words: EliasFano
    pointers: Sequence[EliasFano]
    levels: Sequence[EliasFano]

    @classmethod
    def build(cls, ngrams: np.ndarray, frequent_words: int) -> tuple[Trie, np.ndarray]:
        """Build a trie from ``ngrams``, which may contain duplicates. Return it with each n-gram's leaf index."""
        word_ids = ngrams.copy()
        is_rare = ngrams >= RARE_WORD_FLAG
        rare_words, indices = np.unique(
            ngrams[is_rare] - RARE_WORD_FLAG, return_inverse=True
        )
        word_ids[is_rare] = frequent_words + indices

        pointers = []
        levels = []
        nodes = 0
        parent_count = 1
        for position_words in word_ids:
            children, nodes = np.unique(
                nodes << 32 | position_words, return_inverse=True
            )
            parents = children >> 32
            child_words = children & 0xFFFFFFFF
            deltas = np.where(
                np.diff(parents, prepend=-1) != 0,
                child_words + 1,
                np.diff(child_words, prepend=0),
            )
            pointers.append(
                EliasFano.encode(np.searchsorted(parents, np.arange(parent_count + 1)))
            )
            levels.append(EliasFano.encode(np.cumsum(np.append(0, deltas))))
            parent_count = len(children)
        return (
            cls(frequent_words, EliasFano.encode(rare_words), pointers, levels),
            nodes,
        )

    @classmethod
    def from_arrays(cls, arrays: Sequence[np.ndarray], frequent_words: int) -> Trie:
        rare_words, *sequences = map(EliasFano, arrays)
        return cls(
            frequent_words,
            rare_words,
            sequences[: len(sequences) // 2],
            sequences[len(sequences) // 2 :],
        )

    def arrays(self) -> list[np.ndarray]:
        return [
            sequence.words
            for sequence in (self.rare_words, *self.pointers, *self.levels)
        ]

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's context node and leaf node, using -1 for nodes that are not in the trie."""
        nodes = contexts = np.zeros(ngrams.shape[1], np.int64)
        for position_words, pointers, level in zip(ngrams, self.pointers, self.levels):
            word_ids = self._own_numbers(position_words)
            active = np.flatnonzero((nodes >= 0) & (word_ids >= 0))
            lookup_keys, key_indices = np.unique(
                nodes[active] << 32 | word_ids[active], return_inverse=True
            )
            is_first = np.diff(lookup_keys >> 32, prepend=-1) != 0
            parents = lookup_keys[is_first] >> 32
            parent_indices = np.cumsum(is_first) - 1
            base = level[pointers[parents]][parent_indices]
            end = pointers[parents + 1][parent_indices]
            # Each level starts with a sentinel 0, so node n is stored at index n + 1.
            indices, is_match = level.successor(base + (lookup_keys & 0xFFFFFFFF) + 1)
            contexts, nodes = nodes, np.full(len(nodes), -1)
            nodes[active] = np.where(is_match & (indices <= end), indices - 1, -1)[
                key_indices
            ]
        return contexts, nodes

    def leaves(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram and context node of every leaf."""
        ngrams = np.empty((0, 1), np.int64)
        for pointers, level in zip(self.pointers, self.levels):
            starts, values = pointers.decode(), level.decode()
            parents = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            ngrams = np.vstack(
                [ngrams[:, parents], values[1:] - values[starts[parents]] - 1]
            )
        is_rare = ngrams >= self.frequent_words
        ngrams[is_rare] = (
            RARE_WORD_FLAG
            + self.rare_words.decode()[ngrams[is_rare] - self.frequent_words]
        )
        return ngrams, parents

    def _own_numbers(self, word_codes: np.ndarray) -> np.ndarray:
        word_ids = word_codes.copy()
        is_rare = word_codes >= RARE_WORD_FLAG
        indices, is_match = self.rare_words.successor(
            word_codes[is_rare] - RARE_WORD_FLAG
        )
        word_ids[is_rare] = np.where(is_match, self.frequent_words + indices, -1)
        return word_ids


def quantize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize values into equal-width bins. Return a one-byte code per value and a codebook of bin means."""
    low, high = (values.min(), values.max()) if len(values) else (0, 0)
    codes = np.rint(
        (values - low) * (QUANTIZATION_LEVELS - 1) / (high - low or 1)
    ).astype(np.uint8)
    totals, counts = (
        np.bincount(codes, weights, QUANTIZATION_LEVELS) for weights in (values, None)
    )
    return codes, np.rint(totals / np.maximum(counts, 1) / VALUE_GRID) * VALUE_GRID


def write_arrays(uri: str, arrays: Sequence[np.ndarray]) -> None:
    """Write arrays to an Arrow file atomically, so a retried task can safely overwrite it."""
    filesystem, path = _resolve_filesystem(uri)
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, [str(index) for index in range(len(columns))])
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(temp_path, path)


def mmap_arrays(uri: str) -> list[np.ndarray]:
    """Load arrays from an Arrow file, memory-mapping it on a mounted file system and reading it otherwise."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_file(path) as source:
        return [
            column.values.to_numpy()
            for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@")
    )
    return (
        fs.LocalFileSystem(use_mmap=True)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem
    ), path
