"""Byte-level byte-pair encoding (BPE) and decoding, with merges applied in bulk over the corpus.

Instead of encoding one word at a time, a task stores all distinct words in a block of its partition
as one linked list of symbols. An inverted index maps each mergeable pair to its positions. Merges
are applied in rank order, each to all words at once, and only the neighbours affected by a merge
are reindexed. A word's token ids don't depend on other words, so encoding needs no shuffle.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    get_run_offsets,
    is_run_start,
)
from cupel.llm.chunks import (
    GPT2_PATTERN,
    decode_chunks,
    encode_in_chunks,
    encode_parts,
    dictionary_encode,
)
from cupel.llm.documents import MEGABYTE, ensure_parallelism, to_utf8_bytes
from cupel.llm.tasks import (
    iter_block_ranges,
    release_memory,
    ship_library,
    iter_text_blocks,
)

# Bytes of text encoded per merge batch. A task needs about 15 times this much memory.
MERGE_BATCH_BYTES = 6 * MEGABYTE

# Chunks converted to Python strings per batch. The strings use several times the raw size.
PRETOKENIZE_BATCH_SIZE = 1024

NO_MERGE = -1

Batches = Iterable[pa.RecordBatch]


def encode(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = GPT2_PATTERN,
    with_decoded: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching tiktoken's ``encode_ordinary``.

    ``ranks_path`` is a file with one base64 token and its rank per line. Each match of ``pattern``
    is encoded independently. Null and empty texts produce no ids. ``with_decoded`` adds the decoded
    bytes, which avoids a second pass when verifying the round trip.
    """

    def encode_batches(
        codec: ByteBpeCodec, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, MERGE_BATCH_BYTES):
            ids = codec.encode(block["text"].to_pylist(), pattern)
            for start, end in iter_block_ranges(block["text"], MEGABYTE):
                columns = {"doc_id": block["doc_id"][start:end], "ids": ids[start:end]}
                if with_decoded:
                    columns["decoded"] = codec.decode(columns["ids"])
                yield pa.record_batch(columns)

    text_df = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    )
    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return _map_with_codec(text_df, ranks_path, encode_batches, schema)


def decode(encoded_df: DataFrame, ranks_path: str) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``ids`` for each row.

    ``decoded`` is null if ``ids`` is null, or contains a null or an out-of-vocabulary id.
    """

    def decode_batches(
        codec: ByteBpeCodec, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}
            )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return _map_with_codec(
        ids_df, ranks_path, decode_batches, "doc_id long, decoded binary"
    )


class ByteBpeCodec:
    """BPE codec whose token ids are ranks. Two tokens merge if their concatenation is a token."""

    def __init__(self, rank_file: bytes):
        lines = (
            line.rpartition(b" ") for line in rank_file.splitlines() if line.strip()
        )
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens = {rank: token for token, rank in ranks.items()}
        self.size = max(tokens) + 1
        self.tokens = pa.array(
            [tokens.get(rank) for rank in range(self.size)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]], ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        # Tokens that can merge into a token of lower rank.
        self.enables_earlier = {
            part for *parts, rank in merges for part in parts if rank < part
        }
        left, right, self._ranks = np.array(
            [*merges, (self.size + 1, 0, NO_MERGE)]
        ).T.copy()
        self._pairs = left << 32 | right

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or ``NO_MERGE``."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_MERGE)

    def encode(self, texts: list[bytes], pattern: str = GPT2_PATTERN) -> pa.ListArray:
        split_regex = regex.compile(pattern)
        if split_regex.groups:
            raise ValueError("the split pattern must not have capturing groups")

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            return encode_parts(*_pretokenize(split_regex, chunks), self._replay)

        if pattern == GPT2_PATTERN:
            return encode_in_chunks(texts, encode_chunks)
        return encode_chunks(pa.array(texts, pa.binary()))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.if_else(
            ids.is_valid(), pc.binary_join(to_list_array(tokens, offsets), b""), None
        )

    def _replay(self, words: pa.Array) -> pa.ListArray:
        release_memory()
        return _MergeState(self, words).run()


class _MergeState:
    """A doubly linked list of the symbols of many words, with a sentinel at each word boundary.

    ``wall`` is the sentinel symbol and ``gone`` is the tombstone for a removed symbol.
    """

    def __init__(self, codec: ByteBpeCodec, words: pa.Array):
        self.codec = codec
        self.wall = codec.size
        self.gone = -1
        self.symbols = self._initial_symbols(words)
        self.word_at = np.cumsum(self.symbols == self.wall, dtype=np.int32)
        self.after = np.arange(1, len(self.symbols) + 1, dtype=np.int32)
        self.before = self.after - 2
        self.rank_at = np.full(len(self.symbols), NO_MERGE, np.int32)
        self.positions_of: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []

    def run(self) -> pa.ListArray:
        num_pairs = len(self.symbols) - 1
        batch_size = 1 << 18
        for start in range(0, num_pairs, batch_size):
            self._index(np.arange(start, min(start + batch_size, num_pairs)))
        while self.due:
            rank = heappop(self.due)
            candidates = np.sort(np.concatenate(self.positions_of.pop(rank)))
            positions = candidates[
                is_run_start(candidates) & (self.rank_at[candidates] == rank)
            ]
            if not len(positions):
                continue
            non_overlapping = self._without_overlaps(positions)
            if rank in self.codec.enables_earlier and self._enables_earlier(
                non_overlapping, rank
            ):
                is_leftmost = is_run_start(self.word_at[positions])
                self._index(positions[~is_leftmost])
                self._merge(positions[is_leftmost], rank)
            else:
                self._merge(non_overlapping, rank)
        remaining = self.symbols[self.symbols != self.gone]
        sentinels = np.flatnonzero(remaining == self.wall)
        return to_list_array(
            remaining[remaining != self.wall], sentinels - np.arange(len(sentinels))
        )

    def _initial_symbols(self, words: pa.Array) -> np.ndarray:
        """Return one symbol per byte, or a single symbol for a word that is already a token."""
        sizes = pc.binary_length(words).to_numpy()
        offsets = sizes_to_offsets(sizes)
        data = pc.binary_join(to_list_array(words, [0, len(words)]), b"")[0].as_py()
        symbols = self.codec.byte_ids[np.frombuffer(data, np.uint8)]
        word_token_ids = pc.index_in(words, self.codec.tokens).fill_null(-1).to_numpy()
        is_single_token = (word_token_ids >= 0) & (sizes > 0)
        symbols[np.repeat(is_single_token, sizes)] = self.gone
        symbols[offsets[:-1][is_single_token]] = word_token_ids[is_single_token]
        symbols = np.insert(symbols, offsets, self.wall)
        return symbols[symbols != self.gone]

    def _index(self, positions: np.ndarray) -> None:
        """Index the pairs starting at ``positions``. Stale entries are skipped when popped."""
        ranks = self.codec.merge_ranks(
            self.symbols[positions], self.symbols[self.after[positions]]
        )
        self.rank_at[positions] = ranks
        entries = np.sort((ranks << 32 | positions)[ranks != NO_MERGE])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        offsets = get_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self.positions_of:
                self.positions_of[rank] = []
                heappush(self.due, rank)
            self.positions_of[rank].append(positions[start:end])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs, as in ``aaaa``, by keeping every other one from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _enables_earlier(self, positions: np.ndarray, rank: int) -> bool:
        """Return whether merging these pairs from left to right creates a pair of lower rank.

        Such a pair must be merged first, so the caller falls back to one merge per word at a time.
        This never happens with ranks produced directly by BPE training.
        """
        next_positions = self.after[self.after[positions]]
        merged_ids = np.full(len(positions), rank)
        follows_merge = np.append(False, next_positions[:-1] == positions[1:])
        left_ids = np.where(follows_merge, rank, self.symbols[self.before[positions]])
        new_ranks = self.codec.merge_ranks(
            np.append(left_ids, merged_ids),
            np.append(merged_ids, self.symbols[next_positions]),
        )
        return bool(((new_ranks != NO_MERGE) & (new_ranks < rank)).any())

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right = self.after[positions]
        next_positions = self.after[right]
        self.symbols[positions], self.symbols[right], self.rank_at[right] = (
            rank,
            self.gone,
            NO_MERGE,
        )
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._index(np.concatenate([self.before[positions], positions]))


def _pretokenize(
    split_regex: regex.Pattern, chunks: pa.Array
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split ``chunks`` into words. Return the words in order and each chunk's offsets into them."""
    words, counts = [pa.array([], pa.binary())], []
    for start in range(0, len(chunks), PRETOKENIZE_BATCH_SIZE):
        matches = list(
            map(
                split_regex.findall,
                decode_chunks(chunks[start : start + PRETOKENIZE_BATCH_SIZE]),
            )
        )
        words.append(pa.array(list(chain.from_iterable(matches)), pa.binary()))
        counts += map(len, matches)
    return dictionary_encode(pa.concat_arrays(words)), sizes_to_offsets(counts)


def _map_with_codec(
    df: DataFrame,
    ranks_path: str,
    func: Callable[[ByteBpeCodec, Batches], Batches],
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    ranks_broadcast = df.sparkSession.sparkContext.broadcast(
        Path(ranks_path).read_bytes()
    )
    return df.mapInArrow(
        lambda batches: func(_get_worker_codec(ranks_broadcast.value), batches), schema
    )


@lru_cache(maxsize=1)
def _get_worker_codec(rank_file: bytes) -> ByteBpeCodec:
    return ByteBpeCodec(rank_file)
