"""Vectorized tokenization of texts into hashed words, without a Python object per word.

Words are identified by 64-bit hashes. Two given words collide with probability 2**-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from cupel.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    offsets_to_segment_ids,
)

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Masks for the first 0 to 8 bytes of a little-endian integer.
BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)

# Words longer than this are rare, and faster to hash individually.
LONG_WORD_BYTES = 64


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order, with A to Z lower-cased."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)


def split_words(texts: list[bytes], separators: bytes) -> TokenizedTexts:
    """Split ``texts`` into words on ``separators``, which must be ASCII and include the newline."""
    data = b"\n".join([b"", *texts, b"\n" * 8]).lower()
    text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
    is_separator = is_any_of(data, separators)
    boundaries = np.flatnonzero(is_separator[1:] != is_separator[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]
    hashes = _hash_words(data, starts, sizes)
    return TokenizedTexts(
        data, text_starts, starts, sizes, hashes, np.searchsorted(starts, text_starts)
    )


def is_any_of(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_set for code in range(256))), bool
    )


def read_leading_bytes(
    data: bytes, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian integer."""
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned[starts] & BYTE_MASKS[np.minimum(sizes, 8)]


def _hash_words(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    hashes = mix64(
        read_leading_bytes(data, starts, sizes) ^ (sizes.view(np.uint64) * GOLDEN_GAMMA)
    )
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining_bytes = sizes[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ read_leading_bytes(data, starts[pending] + offset, remaining_bytes)
        )
        pending = pending[remaining_bytes > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return hashes
