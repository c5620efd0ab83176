"""Vectorized word splitting for Arrow text arrays, so Python processes each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wardlight.llm.batches import to_binary_array, get_bytes_and_offsets

CACHED_CHUNK_BYTES = 10 << 20


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each text's word count."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pc.list_flatten(words), pc.list_value_length(words).fill_null(
        0
    ).to_numpy().astype(np.int64)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly at boundaries that no token of a word-splitting tokenizer crosses.

    Splits occur before a space or newline that follows a visible ASCII character or ends a whitespace run, and
    between an ASCII letter and trailing punctuation. Returns the chunks and each text's offset into them.
    """
    data, text_offsets = get_bytes_and_offsets(texts)
    is_visible = (data > 0x20) & (data < 0x7F)
    is_space = (data == ord(" ")) | (data == ord("\n"))
    # In UTF-8, all non-ASCII whitespace starts with byte C2, E1, E2 or E3.
    starts_word = is_visible | (data > 0xC2) & (data - np.uint8(0xE1) > 2)
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # ASCII punctuation up to ".", except the apostrophe and hyphen, which contractions and special tokens use.
    is_trailing_punct = (
        is_visible & (data <= ord(".")) & (data != ord("'")) & (data != ord("-"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_space[1:]
    is_boundary[:-2] |= is_space[:-1] & starts_word[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_trailing_punct[1:]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets).view(
        pa.large_string()
    ), np.searchsorted(chunk_offsets, text_offsets)


class ChunkedEncoder:
    """Encodes texts chunk by chunk, with an LRU cache of encoded chunks.

    ``encode`` maps a list of chunks to a binary array of their token ids, as 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], pa.Array]):
        self._encode = encode
        self._chunks = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into that array."""
        chunks, text_offsets = split_chunks(texts)
        dict_encoded = chunks.dictionary_encode()
        data, offsets = get_bytes_and_offsets(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data.view("<i4"), offsets[text_offsets] // 4

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        # Use the cache as the probe side so the hash table is built on the smaller input.
        match_indices = pc.index_in(self._chunks, value_set=distinct_chunks)
        cache_hits = match_indices.drop_null().to_numpy()
        cache_misses = np.flatnonzero(
            np.bincount(cache_hits, minlength=len(distinct_chunks)) == 0
        )
        new_ids = self._encode(
            distinct_chunks.take(cache_misses).to_numpy(zero_copy_only=False).tolist()
        )

        order = np.empty(len(distinct_chunks), np.int64)
        order[np.concatenate([cache_hits, cache_misses])] = np.arange(
            len(distinct_chunks)
        )
        ids = pa.concat_arrays(
            [self._ids.filter(match_indices.is_valid()), new_ids]
        ).take(order)

        chunks = pa.concat_arrays(
            [distinct_chunks, self._chunks.filter(match_indices.is_null())]
        )
        limit = int(
            np.searchsorted(get_bytes_and_offsets(chunks)[1][1:], CACHED_CHUNK_BYTES)
        )
        self._chunks, self._ids = (
            chunks[:limit],
            pa.concat_arrays([ids, self._ids.filter(match_indices.is_null())])[:limit],
        )
        return ids
