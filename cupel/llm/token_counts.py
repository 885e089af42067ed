"""Count tokens under a SentencePiece BPE model without producing token ids.

A word starts as a linked list of characters. The lowest-ranked adjacent pair is popped from a heap
and merged until no pair is in the vocabulary. The token count is the number of initial symbols
minus the number of merges. Each worker caches counts by word. Counting requires no shuffle.
"""

from __future__ import annotations

import re
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cupel.llm.documents import ensure_parallelism
from cupel.llm.tasks import make_text_udf

# SentencePiece encodes a space as this marker. It never follows another character within a piece.
SPACE_MARKER = "▁"
WORD_REGEX = re.compile(f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+")

# Per-worker cache limits: the cache is cleared when full, and longer words are never cached.
REMEMBERED_WORDS = 1_000_000
REMEMBERED_LENGTH = 32


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    Null and empty texts have no tokens. Strings such as ``<s>`` are treated as plain text. Raises
    ``ValueError`` unless the model is a BPE model with byte fallback whose pieces don't span words.
    """
    spark = docs.sparkSession
    model = Path(model_path).read_bytes()
    TokenCounter(model).require_agreement()
    broadcast_model = spark.sparkContext.broadcast(model)

    def count_batch(texts: list[bytes]) -> dict:
        counter = _get_worker_counter(broadcast_model.value)
        counts = [counter.count(text.decode(errors="replace")) for text in texts]
        return {"n_bytes": list(map(len, texts)), "n_tokens": counts}

    sizes = make_text_udf(spark, count_batch, "n_bytes long, n_tokens long")("text")
    texts_df = ensure_parallelism(docs.select("doc_id", "text"))
    return texts_df.select("doc_id", sizes.alias("sizes")).select("doc_id", "sizes.*")


class TokenCounter(dict):
    """A cache from normalised word to token count, computed on first access."""

    def __init__(self, model: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self._ranks = {
            processor.id_to_piece(piece_id): -processor.get_score(piece_id)
            for piece_id in range(processor.get_piece_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self._characters = frozenset(piece for piece in self._ranks if len(piece) == 1)

    def count(self, text: str) -> int:
        return sum(
            map(self.__getitem__, WORD_REGEX.findall(self._model.normalize(text)))
        )

    def require_agreement(self) -> None:
        """Validate counts against SentencePiece on sampled pieces and an unknown character."""
        probe = (
            "".join(list(self._ranks)[::16]).replace(SPACE_MARKER, " ") + "\U0010fffd"
        )
        pieces_within_words = all(map(WORD_REGEX.fullmatch, self._ranks))
        if not pieces_within_words or self.count(probe) != len(
            self._model.encode(probe)
        ):
            raise ValueError(
                "expected a byte-pair model of word pieces, with byte fallback"
            )

    def __missing__(self, word: str) -> int:
        count = self._merge(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = count
        return count

    def _merge(self, word: str) -> int:
        # A symbol is identified by its start index, and ends where the next symbol starts.
        get_rank, length = self._ranks.get, len(word)
        next_start = list(range(1, length + 2))
        prev_start = list(range(-1, length))
        heap = [
            (rank, left, left + 1, left + 2)
            for left in range(length - 1)
            if (rank := get_rank(word[left : left + 2])) is not None
        ]
        heapify(heap)
        num_merges = 0
        while heap:
            _, left, right, end = heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, -1, left
            num_merges += 1
            if left and (rank := get_rank(word[prev_start[left] : end])) is not None:
                heappush(heap, (rank, prev_start[left], left, end))
            if (
                end < length
                and (rank := get_rank(word[left : next_start[end]])) is not None
            ):
                heappush(heap, (rank, left, end, next_start[end]))
        if self._characters.issuperset(word):
            return length - num_merges
        # Byte fallback: an unmerged out-of-vocabulary character counts as one symbol per byte.
        num_symbols = sum(
            (
                1
                if next_start[i] != i + 1 or character in self._characters
                else len(character.encode())
            )
            for i, character in enumerate(word)
        )
        return num_symbols - num_merges


@lru_cache(maxsize=1)
def _get_worker_counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)
