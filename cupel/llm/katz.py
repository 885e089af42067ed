"""A Katz backoff language model over all words and n-grams of a corpus, with no count cutoffs.

Based on Katz, "Estimation of probabilities from sparse data" (IEEE TASSP, 1987)::

    P(w | h) = d(c(h w)) * c(h w) / c(h)     if h w was seen, where d is a Good-Turing discount
             = weight(h) * P(w | h')         otherwise, where h' is h without its first word

The backoff weights normalize each context's probabilities to sum to one. The probability mass
discounted from unigrams goes to the unknown word. Each order is stored as a separate sharded table.
Scoring looks up every token in the highest order, and only backed-off tokens in each lower order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm import packed
from cupel.llm.arrays import (
    sizes_to_offsets,
    distinct,
    mix64,
    offsets_to_segment_ids,
    hash_rows,
    sum_segments,
)
from cupel.llm.ngrams import (
    MAX_DISCOUNTED_COUNT,
    Discounts,
    ShardLayout,
    NgramOrder,
    NgramShard,
    compute_backoff_weights,
    compute_denominators,
)
from cupel.llm.packed import Records, Row, ShardedTable, pack_records, unpack_records
from cupel.llm.vocabulary import (
    FIRST_WORD,
    START,
    Vocabulary,
    WordBlocks,
    build_word_blocks,
    write_vocabulary,
)
from cupel.settings import overridden
from cupel.sources.files import HadoopFileSystem
from cupel.sources.scratch import Workspace, materialize, write_and_reread

# A context is a hot key only above this fraction of all tokens, which caps the number of hot keys.
MIN_HOT_SHARE = 2**-20

# Schema of a block of documents. ``tokens`` packs each word id with its 1-based document index if
# the token still needs scoring, or with 0 if it is only there as context.
RESULT_TYPES = {
    "doc_id": "long",
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}
RESULT_ARRAYS_SCHEMA = ", ".join(
    f"{name} array<{data_type}>" for name, data_type in RESULT_TYPES.items()
)
BLOCK_SCHEMA = f"sender long, tokens binary, {RESULT_ARRAYS_SCHEMA}"

COUNTS_SCHEMA = (
    "contexts binary, followers binary, count_of_counts array<long>, hot array<long>"
)
WEIGHTS_SCHEMA = (
    "shard long, contexts binary, followers binary, weights binary, weight_codes binary, "
    "hot_sums array<struct<context: long, total: long, freed: double, lower: double>>"
)
HOT_CONTEXT_SCHEMA = "context long, total long, freed double, lower double"


class KatzModel:
    """A Katz model stored in a folder. Text is split on ASCII whitespace and ASCII-lowercased."""

    def __init__(self, spark: SparkSession, folder: str, vocabulary_shards: int):
        self._spark, self._folder = spark, folder
        self._vocabulary = Vocabulary(spark, f"{folder}/words", vocabulary_shards)
        self._orders: dict[int, NgramOrder] = {}

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        shard_records: int = packed.SHARD_RECORDS,
    ) -> KatzModel:
        """Train on all rows of ``docs``, including duplicates, and save to a new ``folder``."""
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs.sparkSession
        with overridden(spark, packed.PACKED_SPARK_CONF), Workspace(
            spark, "katz"
        ) as workspace:
            word_blocks = build_word_blocks(workspace, docs, shard_records)
            vocabulary_shards = write_vocabulary(
                workspace, word_blocks, f"{folder}/words", shard_records
            )
            model = cls(spark, folder, vocabulary_shards)
            model._fit_orders(
                workspace,
                model._encode(workspace, word_blocks, order),
                order,
                shard_records,
            )
        orders = [
            (ngram_order.layout.shards, ngram_order.discounts.shares)
            for ngram_order in model._orders.values()
        ]
        metadata = {"words": vocabulary_shards, "orders": orders}
        HadoopFileSystem(spark, folder).create_json(f"{folder}/model.json", metadata)
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model saved by ``fit``. Fails if the fit did not complete."""
        metadata = HadoopFileSystem(spark, folder).read_json(f"{folder}/model.json")
        model = cls(spark, folder, metadata["words"])
        for ngram_size, (num_shards, discount_ratios) in enumerate(
            metadata["orders"], 2
        ):
            model._open_order(ngram_size, num_shards, Discounts(discount_ratios))
        return model

    @property
    def order(self) -> int:
        return len(self._orders) + 1

    @property
    def train_tokens(self) -> int:
        return self._vocabulary.frequencies.tokens

    def score(
        self, docs: DataFrame, block_words: int = packed.SHARD_RECORDS
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        The tokens are the words plus an end token, so a null or empty text has one token. ``score``
        is their log10 probability, and ``base_score`` is the same under a unigram model with
        add-one smoothing. Both are finite. A model trained on no documents contains only the
        unknown word and scores every document as 0.
        """
        with overridden(self._spark, packed.PACKED_SPARK_CONF), Workspace(
            self._spark, "katz"
        ) as workspace:
            word_blocks = build_word_blocks(workspace, docs, block_words)
            blocks = self._encode(workspace, word_blocks, self.order)
            scored_df = self._back_off(
                workspace, blocks, self.order, tasks=word_blocks.tokens // block_words
            )
            return materialize(
                scored_df.select(F.inline(F.arrays_zip(*RESULT_TYPES))), "scores"
            )

    def _back_off(
        self, workspace: Workspace, blocks: DataFrame, ngram_size: int, tasks: int
    ) -> DataFrame:
        """Score unresolved tokens at this order, backing off to the next for unseen n-grams."""

        def update_scores(block: Row, is_seen: np.ndarray, factors: np.ndarray) -> Row:
            ngrams, doc_indices = _get_unresolved_ngrams(block, ngram_size)
            scores = np.bincount(
                doc_indices - 1, np.log10(factors), len(block["score"])
            )
            backoff_ngrams = ngrams[1:, ~is_seen].T
            backoff_doc_indices = np.zeros(backoff_ngrams.shape, np.int64)
            backoff_doc_indices[:, -1:] = doc_indices[~is_seen, None]
            tokens = pack_records([backoff_ngrams.ravel(), backoff_doc_indices.ravel()])
            return block | {"tokens": tokens, "score": scores + block["score"]}

        scored_df, response_dfs = self._evaluate(
            workspace,
            blocks,
            ngram_size,
            lambda block: _get_unresolved_ngrams(block, ngram_size)[0],
            update_scores,
            BLOCK_SCHEMA,
            tasks,
        )
        if ngram_size == 1:
            return scored_df
        scored_df = workspace.store(scored_df, **packed.PARQUET_OPTIONS)
        workspace.release(blocks, *response_dfs)
        return self._back_off(workspace, scored_df, ngram_size - 1, tasks)

    def _evaluate(
        self,
        workspace: Workspace,
        requests_df: DataFrame,
        ngram_size: int,
        get_ngrams: Callable[[Row], Records],
        finalize: Callable[[Row, np.ndarray, np.ndarray], Row],
        output_schema: str,
        tasks: int = 1,
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Run ``ShardedTable.join``, passing each row's ``NgramOrder.factors`` to ``finalize``.

        Lookups are spread over roughly ``tasks`` tasks, even if the table has fewer shards.
        """
        if ngram_size == 1:
            frequencies = self._vocabulary.shared_frequencies
            unigram_model = self._word_model()

            def apply_unigram_factors(row: Row) -> Row:
                factors = unigram_model(frequencies.value.of(get_ngrams(row)[0]))
                return finalize(row, np.ones(len(factors), bool), factors)

            return (
                packed.map_packed_rows(
                    requests_df, apply_unigram_factors, output_schema
                ),
                [],
            )

        order = self._spark.sparkContext.broadcast(self._orders[ngram_size])

        def apply_ngram_factors(row: Row, responses: Records | None) -> Row:
            responses = np.empty((3, 0), np.int64) if responses is None else responses
            return finalize(row, *order.value.factors(responses))

        table = ShardedTable(
            self._table(ngram_size).drop("hot_sums"),
            lambda ngrams: order.value.layout.route(ngrams),
            lambda shard, ngrams: order.value.answer(shard, ngrams),
            parts=_get_partition_count(ngram_size),
            copies=max(tasks // self._orders[ngram_size].layout.shards, 1),
        )
        return table.join(
            workspace, requests_df, get_ngrams, apply_ngram_factors, output_schema
        )

    def _word_model(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that maps word counts to unigram probabilities."""
        counts, words_per_count = frequencies = self._vocabulary.frequencies
        discounts = Discounts.good_turing(
            [
                int(words_per_count[counts == count].sum())
                for count in range(1, MAX_DISCOUNTED_COUNT + 2)
            ]
        )
        leftover_mass = float((counts - discounts.kept(counts)) @ words_per_count)
        denominator = compute_denominators(frequencies.tokens, leftover_mass)
        return (
            lambda word_counts: np.where(
                word_counts > 0, discounts.kept(word_counts), leftover_mass or 1
            )
            / denominator
        )

    def _encode(
        self, workspace: Workspace, word_blocks: WordBlocks, order: int
    ) -> DataFrame:
        frequencies = self._vocabulary.shared_frequencies
        add_one_denominator = (
            self.train_tokens + self._vocabulary.frequencies.distinct_words + 1
        )

        def init_block(block: Row, ids: np.ndarray) -> Row:
            offsets = sizes_to_offsets(block["lengths"])
            counts = frequencies.value.of(ids)
            pad_positions = np.repeat(offsets[:-1], order - 1)
            tokens = [
                np.insert(ids, pad_positions, START),
                np.insert(offsets_to_segment_ids(offsets) + 1, pad_positions, 0),
            ]
            return {
                "sender": block["sender"],
                "tokens": pack_records(tokens),
                "doc_id": block["doc_ids"],
                "n_tokens": block["lengths"],
                "n_known": sum_segments(counts > 0, offsets),
                "base_score": sum_segments(
                    np.log10((counts + 1) / add_one_denominator), offsets
                ),
                "score": np.zeros(len(offsets) - 1),
            }

        return self._vocabulary.encode(workspace, word_blocks, init_block, BLOCK_SCHEMA)

    def _fit_orders(
        self, workspace: Workspace, blocks: DataFrame, order: int, shard_records: int
    ) -> None:
        num_shards = packed.choose_shard_count(
            self._spark, self.train_tokens, shard_records
        )
        hot_threshold = max(shard_records // 4, int(self.train_tokens * MIN_HOT_SHARE))
        hot_keys = hash_rows(
            [
                np.arange(
                    FIRST_WORD, self._vocabulary.frequencies.first_ids(hot_threshold)
                )
            ]
        )
        for ngram_size in range(2, order + 1):
            start_context_key = hash_rows(np.full((ngram_size - 1, 1), START))
            layout = ShardLayout(
                num_shards, np.sort(np.concatenate([start_context_key, hot_keys]))
            )
            counts_df = workspace.store(
                _count(blocks, ngram_size, layout, hot_threshold),
                **packed.PARQUET_OPTIONS,
            )
            if ngram_size == order:
                workspace.release(blocks)
            *count_of_counts, hot_ngram_keys = counts_df.agg(
                *(
                    total(F.col("count_of_counts")[count])
                    for count in range(1, MAX_DISCOUNTED_COUNT + 2)
                ),
                F.flatten(F.collect_list("hot")),
            ).first()
            self._write_order(
                workspace,
                counts_df,
                ngram_size,
                layout,
                Discounts.good_turing(count_of_counts),
            )
            hot_keys = np.array(hot_ngram_keys, np.int64).view(np.uint64)

    def _write_order(
        self,
        workspace: Workspace,
        counts_df: DataFrame,
        ngram_size: int,
        layout: ShardLayout,
        discounts: Discounts,
    ) -> None:
        """Write n-grams with backoff weights, then aggregate hot-context sums across shards."""

        def add_backoff_weights(
            row: Row, _: np.ndarray, lower_order_probs: np.ndarray
        ) -> Row:
            shard = NgramShard(row)
            sums = (
                *shard.masses(discounts),
                sum_segments(lower_order_probs, shard.bounds),
            )
            weights = compute_backoff_weights(*sums)
            context_keys = hash_rows(shard.contexts)
            unique_indices, codes = distinct(mix64(weights))
            hot_contexts, _ = layout.find_hot(context_keys)
            hot_sums = (
                values[hot_contexts].tolist()
                for values in (context_keys.view(np.int64), *sums)
            )
            return row | {
                "shard": row["sender"],
                "weights": pack_records([weights[unique_indices]]),
                "weight_codes": pack_records([codes.astype(np.int64)]),
                "hot_sums": list(zip(*hot_sums)),
            }

        requests_df = counts_df.select(
            F.col("shard").alias("sender"), "contexts", "followers"
        )
        weighted_df, response_dfs = self._evaluate(
            workspace,
            requests_df,
            ngram_size - 1,
            lambda row: NgramShard(row).suffixes(),
            add_backoff_weights,
            WEIGHTS_SCHEMA,
        )
        writer = weighted_df.withColumn(
            "part", F.col("shard") % _get_partition_count(ngram_size)
        ).write
        writer.options(**packed.PARQUET_OPTIONS).parquet(
            self._path("ngrams", ngram_size), partitionBy="part"
        )
        workspace.release(counts_df, *response_dfs)
        by_hot_context = (
            self._table(ngram_size).select(F.inline("hot_sums")).groupBy("context")
        )
        sum_exprs = (F.sum(name).alias(name) for name in ("total", "freed", "lower"))
        write_and_reread(
            by_hot_context.agg(*sum_exprs), self._path("hot_contexts", ngram_size)
        )
        self._open_order(ngram_size, layout.shards, discounts)

    def _open_order(
        self, ngram_size: int, num_shards: int, discounts: Discounts
    ) -> None:
        hot_contexts = (
            self._spark.read.schema(HOT_CONTEXT_SCHEMA)
            .parquet(self._path("hot_contexts", ngram_size))
            .toArrow()
        )
        sort_indices = np.argsort(hot_contexts["context"].to_numpy().view(np.uint64))
        keys, totals, leftover_mass, lower_order_mass = (
            values.to_numpy()[sort_indices] for values in hot_contexts.columns
        )
        self._orders[ngram_size] = NgramOrder(
            ShardLayout(num_shards, keys.view(np.uint64)),
            discounts,
            compute_denominators(totals, leftover_mass),
            compute_backoff_weights(totals, leftover_mass, lower_order_mass),
        )

    def _table(self, ngram_size: int) -> DataFrame:
        return self._spark.read.schema(f"{WEIGHTS_SCHEMA}, part int").parquet(
            self._path("ngrams", ngram_size)
        )

    def _path(self, table: str, ngram_size: int) -> str:
        return f"{self._folder}/{table}/order={ngram_size}"


def _get_partition_count(ngram_size: int) -> int:
    """Return the number of partitions to store and join, which grows with the n-gram table."""
    return ngram_size - 1


def _get_unresolved_ngrams(block: Row, ngram_size: int) -> tuple[Records, np.ndarray]:
    """Return the n-gram ending at each unresolved token, and its 1-based document index."""
    ids, doc_indices = unpack_records(block["tokens"])
    starts = np.flatnonzero(doc_indices[ngram_size - 1 :] > 0)
    ngrams = np.empty((ngram_size, len(starts)), np.int64)
    for offset, word_ids in enumerate(ngrams):
        ids[offset:].take(starts, out=word_ids, mode="clip")
    return ngrams, doc_indices[ngram_size - 1 :].take(starts)


def _count(
    blocks: DataFrame, ngram_size: int, layout: ShardLayout, hot_threshold: int
) -> DataFrame:
    def build_shard_row(ngrams: Records, counts: np.ndarray) -> Row:
        capped_counts = np.minimum(counts, MAX_DISCOUNTED_COUNT + 2)
        return NgramShard.row_of(ngrams, counts) | {
            "count_of_counts": np.bincount(
                capped_counts, minlength=MAX_DISCOUNTED_COUNT + 2
            ),
            "hot": hash_rows(ngrams[:, counts > hot_threshold]).view(np.int64),
        }

    return packed.sum_by_key(
        blocks.select("tokens"),
        lambda block: (_get_unresolved_ngrams(block, ngram_size)[0], None),
        layout.route,
        build_shard_row,
        COUNTS_SCHEMA,
    )
