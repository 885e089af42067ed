"""Shingle sets, 8-bit MinHash signatures, and multi-index hash keys for those signatures.

Based on Li and König, "b-bit minwise hashing" (WWW 2010), and Norouzi, Punjani and Fleet, "Fast
search in Hamming space with multi-index hashing" (CVPR 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from cupel.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    is_run_start,
    hash_windows,
)
from cupel.llm.words import WHITE_SPACE, split_words

SYMBOL_BITS = 8


def compute_shingle_sets(texts: list[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the distinct shingles of each text as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_words`` words yields a single shingle of all its words. A text with no words yields
    an empty set.
    """
    words = split_words(texts, WHITE_SPACE)
    shingles = hash_windows(words.keys, shingle_words)
    shingle_sets = []
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < shingle_words:
            shingle_sets.append(
                hash_windows(words.keys[start:end], max(end - start, 1))
            )
        else:
            sorted_hashes = np.sort(shingles[start : end - shingle_words + 1])
            shingle_sets.append(sorted_hashes[is_run_start(sorted_hashes)])
    return shingle_sets


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing parameters: the chunk layout and the mismatches allowed per chunk.

    By the pigeonhole principle, two signatures that differ in at most ``max_distance`` symbols have
    a chunk with at most ``chunk_errors`` mismatches. One key is generated for each way of masking
    ``chunk_errors`` positions in a chunk, so the two signatures are guaranteed to share a key.
    """

    chunks: int = 32
    chunk_symbols: int = 6
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if (
            self.chunks < 1
            or not 0 <= self.chunk_errors < self.chunk_symbols <= 64 // SYMBOL_BITS
        ):
            raise ValueError(
                "a chunk has 1 to 8 symbols, and fewer errors than symbols"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * math.comb(self.chunk_symbols, self.chunk_errors)

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard index exceeds ``max_distance``."""
        mismatch_prob = (1 - similarity) * (1 - 2**-SYMBOL_BITS)
        return sum(
            math.comb(self.symbols, distance)
            * mismatch_prob**distance
            * (1 - mismatch_prob) ** (self.symbols - distance)
            for distance in range(self.max_distance + 1, self.symbols + 1)
        )

    @classmethod
    def for_similarity(
        cls, similarity: float, max_miss_rate: float = 2e-5
    ) -> MultiIndex:
        """Return the index with the longest chunks that meets ``max_miss_rate`` at the threshold."""
        for chunk_symbols in range(8, 1, -1):
            if (index := cls(chunk_symbols=chunk_symbols)).miss_probability(
                similarity
            ) <= max_miss_rate:
                return index
        raise ValueError(f"a similarity of {similarity} is too low to index")

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per set. An empty set gets all zeros."""
        offsets = sizes_to_offsets([len(shingles) for shingles in shingle_sets])
        non_empty = np.flatnonzero(np.diff(offsets))
        # Multiplying by an odd number permutes the odd 32-bit integers.
        elements = np.concatenate(shingle_sets).astype(np.uint32) | 1
        multipliers = _generate_salts(self.symbols).astype(np.uint32)
        min_hashes = np.zeros((self.symbols, len(shingle_sets)), np.uint64)
        permuted = np.empty_like(elements)
        for symbol, multiplier in enumerate(multipliers | 1):
            np.multiply(elements, multiplier, out=permuted)
            min_hashes[symbol, non_empty] = np.minimum.reduceat(
                permuted, offsets[non_empty]
            )
        return mix64(min_hashes).T.astype(np.uint8, order="C")

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of ``keys_per_signature`` bucket keys per signature."""
        padded = np.zeros((len(signatures), self.chunks, 8), np.uint8)
        padded[:, :, : self.chunk_symbols] = signatures.reshape(
            -1, self.chunks, self.chunk_symbols
        )
        masks = [
            sum(0xFF << SYMBOL_BITS * position for position in positions)
            for positions in combinations(range(self.chunk_symbols), self.chunk_errors)
        ]
        masked = padded.view("<u8") & ~np.array(masks, np.uint64)
        return mix64(
            masked.reshape(-1, self.keys_per_signature)
            + _generate_salts(self.keys_per_signature)
        )


def _generate_salts(count: int) -> np.ndarray:
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)
