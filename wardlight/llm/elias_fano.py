"""Elias-Fano encoding of non-decreasing integers, with vectorized random access and successor queries.

Each value is split into low bits, stored verbatim, and high bits, stored in unary: value ``i`` sets bit ``high + i``.
This takes about ``2 + log2(max_value / count)`` bits per value and allows reads without decoding the whole sequence.
"""

from __future__ import annotations

import numpy as np

HEADER_WORDS = 3


class EliasFano:
    """A view of an encoded sequence backed by ``words``, which may be memory-mapped.

    The layout is a header (element count, number of low bits, number of high words), the low bits, the high bits,
    and a rank index with a 32-bit count of the set bits before each high word.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self._count, self._low_bits, num_high_words = words[:HEADER_WORDS].tolist()
        num_low_words = self._count * self._low_bits // 64 + 2
        self._lows, self._highs, ranks = np.split(
            words[HEADER_WORDS:], [num_low_words, num_low_words + num_high_words]
        )
        self._ones_before = ranks.view(np.uint32)[:num_high_words]

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-decreasing sequence of non-negative 64-bit integers."""
        count = len(values)
        max_value = int(values[-1]) if len(values) else 0
        low_bits = max(0, (max_value // max(count, 1)).bit_length() - 1)

        lows = np.zeros(count * low_bits // 64 + 2, np.uint64)
        word_index, shift = _word_and_shift(np.arange(count) * low_bits)
        low = (values & (1 << low_bits) - 1).astype(np.uint64)
        np.add.at(lows, word_index, low << shift)
        np.add.at(lows, word_index + 1, low >> np.uint64(1) >> np.uint64(63) - shift)

        highs = np.zeros(((max_value >> low_bits) + count) // 64 + 1, np.uint64)
        word_index, shift = _word_and_shift((values >> low_bits) + np.arange(count))
        np.add.at(highs, word_index, np.uint64(1) << shift)
        ranks = np.zeros(len(highs) + len(highs) % 2, np.uint32)
        ranks[1 : len(highs)] = np.cumsum(np.bitwise_count(highs[:-1]))

        header = np.array([count, low_bits, len(highs)], np.uint64)
        return cls(np.concatenate([header, lows, highs, ranks.view(np.uint64)]))

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(indices, ones=True) - indices << self._low_bits | self._low(
            indices
        )

    def decode(self) -> np.ndarray:
        """Decode the entire sequence."""
        indices = np.arange(self._count)
        positions = np.flatnonzero(
            np.unpackbits(self._highs.view(np.uint8), bitorder="little")
        )
        return positions - indices << self._low_bits | self._low(indices)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match.

        Binary-searches the elements that share the value's high bits, which lie between two zeros in the unary part.
        """
        num_zeros = 64 * len(self._highs) - self._count
        high = np.minimum(values >> self._low_bits, num_zeros)
        low = values & (1 << self._low_bits) - 1
        start = self._ending_before(high)
        stop = self._ending_before(np.minimum(high + 1, num_zeros))
        is_equal = np.zeros(len(values), bool)
        active = np.flatnonzero(start < stop)
        while len(active):
            middle = start[active] + stop[active] >> 1
            diff = self._low(middle) - low[active]
            is_equal[active[diff == 0]] = True
            start[active] = np.where(diff < 0, middle + 1, start[active])
            stop[active] = np.where(diff < 0, stop[active], middle)
            active = active[start[active] < stop[active]]
        return start, is_equal

    def _ending_before(self, highs: np.ndarray) -> np.ndarray:
        """Count elements with high bits below each of ``highs``. Consecutive duplicates share one lookup."""
        is_run_start = np.diff(highs, prepend=-1) != 0
        zero_ranks = highs[is_run_start] - 1
        counts = np.where(
            zero_ranks < 0,
            0,
            self._select(np.maximum(zero_ranks, 0), ones=False) - zero_ranks,
        )
        return counts[np.cumsum(is_run_start) - 1]

    def _low(self, indices: np.ndarray) -> np.ndarray:
        word_index, shift = _word_and_shift(indices * self._low_bits)
        bits = (
            self._lows[word_index] >> shift
            | self._lows[word_index + 1] << np.uint64(1) << np.uint64(63) - shift
        )
        return bits.view(np.int64) & (1 << self._low_bits) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1-bit (or 0-bit, if ``ones`` is false) at each zero-based rank."""
        prefix_counts = self._ones_before.astype(np.int64)
        prefix_counts = (
            prefix_counts
            if ones
            else 64 * np.arange(len(prefix_counts)) - prefix_counts
        )
        word_index = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = self._highs[word_index] if ones else ~self._highs[word_index]
        remaining = (ranks - prefix_counts[word_index]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8, 4, 2, 1):
            popcount = np.bitwise_count(bits >> offset & np.uint64((1 << width) - 1))
            skip = remaining >= popcount
            remaining -= popcount * skip
            offset += np.uint8(width) * skip
        return 64 * word_index + offset


def _word_and_shift(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions >> 6, (positions & 63).view(np.uint64)
