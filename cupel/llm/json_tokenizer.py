"""Encode text with a ``tokenizers`` JSON definition, caching the ids of each distinct word."""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cupel.llm.arrays import sizes_to_offsets, to_list_array
from cupel.llm.chunks import decode_chunks, encode_in_chunks
from cupel.llm.documents import MEGABYTE

# A worker clears its cache of encoded chunks once it exceeds this size.
MAX_CACHE_BYTES = 64 * MEGABYTE


class JsonTokenizer:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, definition: str):
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._token_bytes = _token_bytes(json.loads(definition))
        self._forget()

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        if self._token_bytes is not None:
            return encode_in_chunks(texts, self._recall_or_encode)
        ids = [self._ids(text.decode(errors="replace")) for text in texts]
        return pa.array(ids, pa.list_(pa.int32()))

    def _ids(self, text: str | tuple[str, ...]) -> np.ndarray:
        (encoding,) = self._library.encode_batch_fast(
            [text], is_pretokenized=not isinstance(text, str), add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_binary())
        self._chunk_ids = pa.array([], pa.list_(pa.int32()))

    def _recall_or_encode(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._chunk_ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_chunks = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(uncached_chunks)
        )
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._encode_each(decode_chunks(uncached_chunks))]
        )
        self._chunks = pa.concat_arrays([self._chunks, uncached_chunks])
        return self._chunk_ids.take(cache_indices)

    def _encode_each(self, chunks: list[str]) -> pa.ListArray:
        """Encode chunks in batches, then split the ids per chunk using token byte lengths."""
        ids = np.concatenate(
            [np.empty(0, np.int32), *map(self._ids, batched(chunks, 256))]
        )
        chunk_offsets = sizes_to_offsets([len(chunk.encode()) for chunk in chunks])
        return to_list_array(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> JsonTokenizer:
    """Return the cached tokenizer shared by all tasks in this Python worker."""
    return JsonTokenizer(definition)


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return each token id's byte length, or None unless this is a GPT-2-style byte-level BPE."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported_features = [
        definition["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel" or model.get("type") != "BPE",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        *(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        ),
        *(
            character.isspace()
            for token in added_tokens
            for character in token["content"]
        ),
    ]
    if (
        any(unsupported_features)
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )
