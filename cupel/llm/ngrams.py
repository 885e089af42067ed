"""Discounts, shard layout and shard storage for one n-gram order of a Katz backoff model."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from cupel.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    find_hashes,
    find_sorted,
    offsets_to_segment_ids,
    take_or_default,
    hash_rows,
    get_run_offsets,
    sum_segments,
    argsort_groups,
    sort_hashes,
)
from cupel.llm.packed import Records, Row, pack_records, get_shard_ids, unpack_records

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5


class Discounts(NamedTuple):
    """Discount ratios by count, from 0 to ``MAX_DISCOUNTED_COUNT + 1``.

    Each ratio is the fraction of the count that is retained. Higher counts use the last ratio.
    """

    shares: Sequence[float]

    @classmethod
    def good_turing(cls, count_of_counts: Sequence[int]) -> Discounts:
        """Compute Katz discounts from the counts of counts for 1 to ``MAX_DISCOUNTED_COUNT + 1``.

        A count is left undiscounted if the formula gives no ratio between 0 and 1, as happens on
        tiny or repetitive corpora.
        """
        frequencies = [0, *count_of_counts]
        cutoff_ratio = (
            (MAX_DISCOUNTED_COUNT + 1)
            * frequencies[MAX_DISCOUNTED_COUNT + 1]
            / frequencies[1]
            if frequencies[1]
            else 1
        )

        def compute_discount(count: int) -> float:
            if cutoff_ratio >= 1 or not frequencies[count]:
                return 1.0
            ratio = (count + 1) * frequencies[count + 1] / (count * frequencies[count])
            return (
                (ratio - cutoff_ratio) / (1 - cutoff_ratio)
                if cutoff_ratio < ratio < 1
                else 1.0
            )

        return cls(
            [1.0, *map(compute_discount, range(1, MAX_DISCOUNTED_COUNT + 1)), 1.0]
        )

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return (
            counts * np.array(self.shares)[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]
        )


def compute_denominators(totals: np.ndarray, leftover_mass: np.ndarray) -> np.ndarray:
    """Return context totals, adding one where discounting leaves no mass for unseen words."""
    return totals + (leftover_mass == 0)


def compute_backoff_weights(
    totals: np.ndarray, leftover_mass: np.ndarray, lower_order_mass: np.ndarray
) -> np.ndarray:
    """Compute the backoff weights that make each context's probabilities sum to one.

    ``lower_order_mass`` is the total probability that the next lower order assigns to the words
    seen in the context.
    """
    return (
        np.where(leftover_mass == 0, 1, leftover_mass)
        / compute_denominators(totals, leftover_mass)
        / (1 - lower_order_mass)
    )


class ShardLayout(NamedTuple):
    """Shards n-grams by context, salting hot contexts with the last word to avoid skew."""

    shards: int
    hot_contexts: np.ndarray

    def route(self, ngrams: Records) -> np.ndarray:
        keys = hash_rows(ngrams[:-1])
        hot_rows, _ = self.find_hot(keys)
        keys[hot_rows] = combine_hashes(keys[hot_rows], ngrams[-1][hot_rows])
        return get_shard_ids(keys, self.shards)

    def find_hot(self, context_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot keys and their positions in ``hot_contexts``.

        A prefilter on the low 16 bits rules out most keys before the search.
        """
        prefilter = np.zeros(1 << 16, bool)
        prefilter[self.hot_contexts.astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter[context_keys.astype(np.uint16)])
        positions = find_sorted(self.hot_contexts, context_keys[candidates])
        return candidates[positions >= 0], positions[positions >= 0]


class NgramShard:
    """The n-grams of one shard, grouped by context."""

    def __init__(self, row: Row):
        *self.contexts, sizes = unpack_records(row["contexts"])
        self.contexts[0] = np.cumsum(self.contexts[0])
        self.words, self.counts = unpack_records(row["followers"])
        self.bounds = sizes_to_offsets(sizes)

    @staticmethod
    def row_of(ngrams: Records, counts: np.ndarray) -> Row:
        """Pack distinct n-grams into ``contexts`` and ``followers``, delta-encoding first words."""
        context_keys, order = sort_hashes(hash_rows(ngrams[:-1]))
        by_first_word = argsort_groups(ngrams[0][order] & 0x7FFFFFFF)
        offsets = get_run_offsets(context_keys[by_first_word])
        order = order[by_first_word]
        first_words, *other_words = ngrams[:-1].take(order[offsets[:-1]], axis=1)
        return {
            "contexts": pack_records(
                [np.diff(first_words, prepend=0), *other_words, np.diff(offsets)]
            ),
            "followers": pack_records([ngrams[-1][order], counts[order]]),
        }

    def suffixes(self) -> Records:
        """Return each n-gram without its first word."""
        sizes = np.diff(self.bounds)
        return np.array(
            [*(np.repeat(words, sizes) for words in self.contexts[1:]), self.words]
        )

    def masses(self, discounts: Discounts) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's total count in this shard and the mass removed by discounting."""
        leftover_mass = self.counts - discounts.kept(self.counts)
        return sum_segments(self.counts, self.bounds), sum_segments(
            leftover_mass, self.bounds
        )


class NgramOrder(NamedTuple):
    """Metadata for one order, shared by all tasks. The arrays align with ``layout.hot_contexts``."""

    layout: ShardLayout
    discounts: Discounts
    hot_denominators: np.ndarray
    hot_weights: np.ndarray

    def answer(self, row: Row | None, ngrams: Records) -> list[np.ndarray]:
        """Look up each n-gram's count and denominator, or its context's backoff weight if unseen."""
        query_keys = hash_rows(ngrams[:-1])
        (counts, denominators), weights = np.zeros(
            (2, len(query_keys)), np.int64
        ), np.ones(len(query_keys))
        if row is not None:
            shard = NgramShard(row)
            context_keys = hash_rows(shard.contexts)
            context_ids = offsets_to_segment_ids(shard.bounds)
            ngram_keys = combine_hashes(context_keys[context_ids], shard.words)
            positions = find_hashes(ngram_keys, combine_hashes(query_keys, ngrams[-1]))
            counts = take_or_default(shard.counts, positions, 0)
            denominators = compute_denominators(*shard.masses(self.discounts))[
                context_ids
            ][positions]
            context_weights = unpack_records(row["weights"])[0].view(np.float64)[
                unpack_records(row["weight_codes"])[0]
            ]
            unseen = np.flatnonzero(positions < 0)
            weights[unseen] = take_or_default(
                context_weights, find_hashes(context_keys, query_keys[unseen]), 1
            )
        hot_rows, positions = self.layout.find_hot(query_keys)
        denominators[hot_rows], weights[hot_rows] = (
            self.hot_denominators[positions],
            self.hot_weights[positions],
        )
        return [counts, denominators * (counts > 0), weights * (counts == 0)]

    def factors(self, lookup_results: Records) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of seen n-grams and each one's probability, or backoff weight if unseen."""
        counts, denominators, weights = lookup_results
        probabilities = self.discounts.kept(counts) / np.maximum(denominators, 1)
        return counts > 0, probabilities + weights.view(np.float64)
