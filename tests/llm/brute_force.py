"""Brute-force reference implementations of the operators, written from their definitions."""

import base64
import math
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

from cupel.llm.chunks import GPT2_PATTERN
from tests.llm.corpora import tokenize_alphanumeric, tokenize_whitespace

# Sentinel tokens. They contain a space, so they cannot collide with real tokens.
START, END, UNKNOWN = " start", " end", " unknown"


class KatzBackoffModel:
    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.grams(text):
                for offset in range(order):
                    self.followers[tuple(context[offset:])][word] += 1
        self.words = self.followers[()]
        self.count_of_counts = Counter(
            (len(context), count)
            for context, word_counts in self.followers.items()
            for count in word_counts.values()
        )
        self.seen_probabilities, self.weight = cache(self._seen_probabilities), cache(
            self._weight
        )

    def grams(self, text: str | None) -> list[list[str]]:
        tokens = [START] * (self.order - 1) + tokenize_whitespace(text) + [END]
        return [tokens[i : i + self.order] for i in range(len(tokens) - self.order + 1)]

    def probability(self, context: tuple, word: str) -> float:
        seen_probs = self.seen_probabilities(context)
        if word in seen_probs:
            return seen_probs[word]
        return (
            self.weight(context) * self.probability(context[1:], word)
            if context
            else 1 - sum(seen_probs.values())
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        smoothed_total = self.words.total() + len(self.words) + 1
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            sum(
                math.log10((self.words[ngram[-1]] + 1) / smoothed_total)
                for ngram in ngrams
            ),
            sum(
                math.log10(self.probability(tuple(ngram[:-1]), ngram[-1]))
                for ngram in ngrams
            ),
        )

    def _discount(self, size: int, count: int) -> float:
        n = [self.count_of_counts[size, frequency] for frequency in range(7)]
        if count > 5 or 6 * n[6] >= n[1]:
            return 1
        discount = ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return discount if 0 < discount < 1 else 1

    def _seen_probabilities(self, context: tuple) -> dict:
        word_counts = self.followers.get(context, Counter())
        discounted = {
            word: count * self._discount(len(context), count)
            for word, count in word_counts.items()
        }
        total = word_counts.total() + (discounted == word_counts)
        return {word: count / total for word, count in discounted.items()}

    def _weight(self, context: tuple) -> float:
        seen_probs = self.seen_probabilities(context)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
        )


def find_near_duplicates(texts: dict, size: int, threshold_pct: int = 80) -> dict:
    """Map each ID to its shingle count and its cluster's lowest ID, by all-pairs Jaccard similarity."""

    def build_shingles(words: list[str]) -> set:
        return {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }

    shingles = {
        doc_id: build_shingles(tokenize_whitespace(text))
        for doc_id, text in texts.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and right_id not in clusters[left_id]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(clusters[doc_id])) for doc_id in shingles
    }


def contamination(
    text: str | None, items: list[tuple], size: int = 13
) -> tuple[int, set, list]:
    """Return a text's word count, contaminated word positions and sorted matching item IDs."""
    words, matched_positions, matched_ids = tokenize_alphanumeric(text), set(), set()
    for length, ngram_index in _index_ngrams(tuple(items), size).items():
        for i in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[i : i + length])):
                matched_positions.update(range(i, i + length))
                matched_ids |= item_ids
    return (
        len(words),
        matched_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def nearest(vectors: dict, query_id: int, k: int) -> list[tuple[int, float]]:
    def cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
        return math.fsum(a * b) / math.sqrt(math.fsum(a * a) * math.fsum(b * b))

    similarities = [
        (key, cosine_similarity(vectors[query_id], vector))
        for key, vector in vectors.items()
        if key != query_id
    ]
    return sorted(similarities, key=lambda pair: (-pair[1], pair[0]))[:k]


def load_tiktoken_encoding(path: str, pattern: str = GPT2_PATTERN) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def _index_ngrams(items: tuple, size: int) -> dict:
    index_by_length = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        if words := tokenize_alphanumeric(text):
            length = min(size, len(words))
            for i in range(len(words) - length + 1):
                index_by_length[length][tuple(words[i : i + length])].add(item_id)
    return index_by_length
