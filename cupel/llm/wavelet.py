"""Wavelet matrix: an integer sequence stored as bit planes that can be queried without decoding.

See Claude, Navarro and Ordóñez, "The wavelet matrix" (Information Systems, 2015). The first plane
holds each value's most significant bit. The values are then stably partitioned by that bit, zeros
first, and the second plane holds their next bit, and so on. Rank maps a position to the next plane,
and select maps it back.
"""

from __future__ import annotations

import numpy as np

# Each plane stores a cumulative popcount per block of this many 64-bit words: 6% space overhead.
BLOCK_WORDS = 8
BLOCK_BITS = 64 * BLOCK_WORDS

LOW_BIT_MASKS = np.array([(1 << num_bits) - 1 for num_bits in range(65)], np.uint64)


class BitPlane:
    """A bit vector with constant-time rank and logarithmic-time select."""

    def __init__(self, buffer: bytes, length: int):
        num_blocks = length // BLOCK_BITS + 1
        self.stored, self.length = buffer, length
        self._words = np.frombuffer(buffer, "<u8", num_blocks * BLOCK_WORDS).reshape(
            num_blocks, -1
        )
        self._ones_before = np.frombuffer(
            buffer, "<u4", offset=self._words.nbytes
        ).astype(np.int64)
        self.zeros = length - int(self.rank(np.array([length]))[0])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        num_bytes = (len(bits) // BLOCK_BITS + 1) * BLOCK_BITS // 8
        packed = np.packbits(bits, bitorder="little").tobytes().ljust(num_bytes, b"\0")
        popcounts = (
            np.bitwise_count(np.frombuffer(packed, "<u8"))
            .reshape(-1, BLOCK_WORDS)
            .sum(axis=1)
        )
        return cls(
            packed + (np.cumsum(popcounts) - popcounts).astype("<u4").tobytes(),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        packed = np.frombuffer(self.stored, np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.stored, np.uint8)[positions >> 3] >> (positions & 7) & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        masks = LOW_BIT_MASKS[
            np.clip(bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64)
        ]
        popcounts = np.bitwise_count(self._words[block_indices] & masks).sum(
            axis=1, dtype=np.int64
        )
        return self._ones_before[block_indices] + popcounts

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        block_indices = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self._words[block_indices] if bit else ~self._words[block_indices]
        popcounts = np.bitwise_count(words).astype(np.int16)
        remaining = ranks - block_ranks[block_indices]
        is_skipped = popcounts.cumsum(axis=1, dtype=np.int16) <= remaining[:, None]
        word_indices = is_skipped.sum(axis=1)
        word = words[np.arange(len(words)), word_indices]
        remaining = remaining - (popcounts * is_skipped).sum(axis=1)
        bit_offsets = np.zeros(len(word), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            bit_offsets += step * (
                np.bitwise_count(word & LOW_BIT_MASKS[bit_offsets + step]) <= remaining
            )
        return BLOCK_BITS * block_indices + 64 * word_indices + bit_offsets

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map ``positions`` to the next plane, for values that have ``bit`` in this plane."""
        ranks = self.rank(positions)
        return np.where(bit, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """A sequence of fewer than 2**32 non-negative integers."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        max_value = int(values.max(initial=1))
        values = values.astype(np.min_scalar_type(max_value))
        planes = []
        for level in reversed(range(max_value.bit_length())):
            bits = values & (1 << level) != 0
            planes.append(BitPlane.of(bits))
            values = np.concatenate([values.compress(~bits), values.compress(bits)])
        return cls(planes)

    def values(self) -> np.ndarray:
        """Decode the full sequence by inverting each partition, from the last plane to the first."""
        values = np.zeros(
            self.planes[0].length, np.min_scalar_type((1 << len(self.planes)) - 1)
        )
        for level, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            unpartitioned = np.empty_like(values)
            unpartitioned[np.flatnonzero(~bits)] = values[: plane.zeros]
            unpartitioned[np.flatnonzero(bits)] = values[plane.zeros :] | (1 << level)
            values = unpartitioned
        return values

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``."""
        values = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            values = values << 1 | bits
            positions = plane.descend(bits, positions)
        return values

    def count(self, value: int) -> int:
        """Return the number of occurrences of ``value``."""
        start, end = self._final_range(value)
        return end - start

    def occurrences(self, value: int) -> np.ndarray:
        """Return the positions of ``value`` in ascending order."""
        positions = np.arange(*self._final_range(value))
        for level, plane in enumerate(reversed(self.planes)):
            bit = value >> level & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _final_range(self, value: int) -> list[int]:
        """Return the contiguous range that ``value`` occupies after the last partition."""
        if value >> len(self.planes):
            return [0, 0]
        bounds = np.array([0, self.planes[0].length])
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            bounds = plane.descend(value >> level & 1, bounds)
        return bounds.tolist()
