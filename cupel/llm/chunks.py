"""Chunk-level tokenization that encodes each distinct word in a batch only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cupel.llm.arrays import sizes_to_offsets, to_list_array
from cupel.llm.words import is_any_of

# Pre-tokenization regex used by GPT-2 and the byte-level tokenizers derived from it.
GPT2_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Encoder = Callable[[pa.Array], pa.ListArray]


def encode_in_chunks(texts: list[bytes], encode: Encoder) -> pa.ListArray:
    """Return the token ids of each text, for a tokenizer that splits on ``GPT2_PATTERN``.

    The pattern never matches or looks ahead across a transition from a visible character to
    whitespace, so texts can be split there. ``encode`` receives each distinct chunk once.
    """
    return encode_parts(*_chunks(texts), encode)


def encode_parts(
    parts: pa.DictionaryArray, offsets: np.ndarray, encode: Encoder
) -> pa.ListArray:
    """Encode the distinct ``parts`` and concatenate their ids per segment of ``offsets``."""
    ids = pc.take(
        encode(parts.dictionary), parts.indices, memory_pool=pa.system_memory_pool()
    )
    return to_list_array(ids.values, ids.offsets.to_numpy()[offsets])


def dictionary_encode(parts: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode ``parts`` as indices into their distinct values.

    Uses the system memory pool so that Arrow and NumPy can reuse each other's freed memory.
    """
    return pc.dictionary_encode(parts, memory_pool=pa.system_memory_pool())


def decode_chunks(chunks: pa.Array) -> list[str]:
    """Decode chunks as UTF-8, substituting the replacement character for invalid bytes."""
    return [
        chunk.decode(errors="replace")
        for chunk in chunks.to_numpy(zero_copy_only=False)
    ]


def _chunks(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of ``texts`` in order, and each text's chunk offsets."""
    buffer = b"".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    chunk_offsets = _find_chunk_boundaries(buffer, text_offsets)
    arrow_buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(buffer)]
    chunks = pa.Array.from_buffers(
        pa.large_binary(), len(chunk_offsets) - 1, arrow_buffers
    )
    return dictionary_encode(chunks), np.searchsorted(chunk_offsets, text_offsets)


def _find_chunk_boundaries(buffer: bytes, text_offsets: np.ndarray) -> np.ndarray:
    data = np.frombuffer(buffer, np.uint8)
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    # Two-byte characters from U+00C0 upwards are never whitespace.
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & is_any_of(buffer, b" \n")[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
