"""Applying a tokenizer of the ``tokenizers`` library to whole arrays of texts, with few and cheap calls to it."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import partial
from itertools import batched, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardlight.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from wardlight.llm.words import ChunkedEncoder

TEXTS_PER_CALL = 64
# Letters only, apart from the one whose lower case is a letter and a mark.
PLAIN_WORD_PATTERN = r"^[ \n]?[^\PLİ]+$"

# Has every kind of place at which texts are cut into chunks, to see whether a tokenizer minds.
CHUNKING_PROBE = (
    "It's one, two.  Three...\n\nFour: 56 é\n x.y,z\t(of the) 。 да нет\n診 end. "
)

# From texts to all their ids, end to end, and the offsets of the texts in them.
TextEncoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def text_encoder(tokenizer: Tokenizer) -> TextEncoder:
    """An encoder that works by cached chunks if the tokenizer splits at words, or else by whole texts."""
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def whole(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = get_bytes_and_offsets(
            _encode_batch(tokenizer, texts.to_pylist())
        )
        return data.view("<i4"), offsets // 4

    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        word_ends = [
            number
            for token, number in tokenizer.get_vocab().items()
            if token.endswith(suffix)
        ]
        chunked = ChunkedEncoder(
            partial(_encode_by_word_boundaries, tokenizer, np.array(word_ends))
        )
    else:
        chunked = ChunkedEncoder(partial(_encode_batch, tokenizer))
    probe = pa.array([CHUNKING_PROBE])
    return chunked if np.array_equal(chunked(probe)[0], whole(probe)[0]) else whole


def _encode_batch(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.Array:
    """The ids of each text. Passing many as the words of one input saves most of the cost of a call."""
    ids, counts = [], []
    for words in batched(texts, TEXTS_PER_CALL):
        encoding = tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        counts += np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        ).tolist()
    return to_binary_array(
        np.array(ids, "<i4"), lengths_to_offsets(np.array(counts, np.int64))
    )


def _encode_by_word_boundaries(
    tokenizer: Tokenizer, word_ends: np.ndarray, chunks: list[str]
) -> pa.Array:
    """Where the ids themselves show where words end, plain words can go as running text, at half the cost."""
    is_plain = pc.match_substring_regex(
        pa.array(chunks, pa.string()), PLAIN_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    lines = map(" ".join, batched(compress(chunks, is_plain), TEXTS_PER_CALL))
    encoded = (
        tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids
        for line in lines
    )
    ids = np.fromiter(chain.from_iterable(encoded), "<i4")
    offsets = np.append(0, np.flatnonzero(np.isin(ids, word_ends)) + 1)
    if len(offsets) - 1 != is_plain.sum():
        return _encode_batch(tokenizer, chunks)
    others = _encode_batch(tokenizer, list(compress(chunks, ~is_plain)))
    places = (
        np.where(is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain))
        - 1
    )
    return pa.concat_arrays([to_binary_array(ids, offsets), others]).take(places)
