"""Elias-Fano encoding of sorted integers, searchable without decompression.

The low bits of each value are bit-packed. The high bits are unary-coded, with a 1 per value and a 0 per
increment, so each value takes about log2(mean gap) + 2 bits.
"""

from typing import NamedTuple

import numpy as np

_BYTE_LOW_BITS = 0x0101010101010101
_BYTE_HIGH_BITS = 0x80 * _BYTE_LOW_BITS
# Lookup table for the position of the k-th set bit in a byte, indexed by 8 * byte + k.
_SELECT_IN_BYTE = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()


class EliasFano(NamedTuple):
    """Encoded sequence, stored as flat arrays so it can be memory-mapped. All lookups are vectorised."""

    width_and_top: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of non-negative integers."""
        values, max_value = np.ascontiguousarray(values, "<i8"), int(values[-1])
        width = max((max_value // len(values)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
        )
        low = np.append(
            np.packbits(low_bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)
        )
        unary = np.zeros(((max_value >> width) + len(values) + 65) // 64 * 64, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        high = np.packbits(unary, bitorder="little").view("<u8")
        ones = (np.cumsum(np.bitwise_count(high)) - np.bitwise_count(high)).astype(
            np.uint32
        )
        return cls(
            np.array([width, max_value]),
            low,
            high,
            ones,
            64 * np.arange(len(high), dtype=np.uint32) - ones,
        )

    def at(self, indices: np.ndarray) -> np.ndarray:
        return (self._select(indices, ones=True) - indices) << self.width_and_top[
            0
        ] | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        width, max_value = self.width_and_top
        targets = np.minimum(targets, max_value + 1)
        buckets = targets >> width
        low_bits = targets & ((1 << width) - 1)
        # Values with the same high bits form a bucket between two zeros, sorted by their low bits.
        left = np.where(
            buckets > 0,
            self._select(np.maximum(buckets - 1, 0), ones=False) - buckets + 1,
            0,
        )
        bucket_end = self._select(buckets, ones=False) - buckets
        right = bucket_end.copy()
        active = np.flatnonzero(left < bucket_end)
        while len(active):
            lo, hi = left[active], right[active]
            mid = (lo + hi) >> 1
            is_less = self._low(mid) < low_bits[active]
            lo = np.where(is_less, mid + 1, lo)
            hi = np.where(is_less, hi, mid)
            left[active], right[active] = lo, hi
            active = active[lo < hi]
        return left, (left < bucket_end) & (self._low(left) == low_bits)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        width = self.width_and_top[0]
        unaligned_words = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        bit_offsets = indices * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << width) - 1
        )

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the 1 or 0 bit with each rank, narrowing by word, then byte, then bit."""
        prefix = self.ones_before if ones else self.zeros_before
        index = np.searchsorted(prefix, ranks.astype(np.uint32), "right") - 1
        words = self.high[index] if ones else ~self.high[index]
        ranks = (ranks - prefix[index]).view(np.uint64)
        byte_sums = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        shift = 8 * np.bitwise_count(
            ((ranks * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - byte_sums) & _BYTE_HIGH_BITS
        )
        ranks -= byte_sums << 8 >> shift & 255
        return (
            64 * index
            + shift
            + _SELECT_IN_BYTE[(8 * (words >> shift & 255) + ranks).view(np.int64)]
        )
