"""A sharded corpus vocabulary, with word ids assigned by descending frequency.

The table is never collected to the driver. Frequency-ranked ids compress well, and a word's count
is a step function of its id. That function has one step per distinct count, hence fewer than
sqrt(2 * tokens) steps, so it is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm import packed
from cupel.llm.arrays import (
    sizes_to_offsets,
    distinct,
    find_hashes,
    to_list_array,
    take_or_default,
    get_run_offsets,
)
from cupel.llm.documents import ensure_parallelism, to_utf8_bytes
from cupel.llm.packed import Records, Row, ShardedTable, pack_records, unpack_records
from cupel.llm.tasks import ddl_to_arrow_schema, ship_library, iter_text_blocks
from cupel.llm.words import WHITE_SPACE, split_words
from cupel.sources.scratch import Workspace

# Ids below FIRST_WORD are reserved for the start-of-text token and out-of-vocabulary words.
START, UNKNOWN, FIRST_WORD = 0, 1, 2

# Hash key of the end-of-text token, which is counted like any other word.
END_KEY = 0

BYTES_PER_WORD = 6

BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, n_tokens long, n_distinct long, words binary, "
    "codes binary"
)
FREQUENCY_STEPS_SCHEMA = "array<struct<count: long, words: long, earlier: long>>"
VOCABULARY_SCHEMA = f"shard long, keys binary, steps {FREQUENCY_STEPS_SCHEMA}"


class Frequencies(NamedTuple):
    """Run-length encoded counts: from ``START``, ``words[i]`` consecutive ids have ``counts[i]``."""

    counts: np.ndarray
    words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.counts @ self.words)

    @property
    def distinct_words(self) -> int:
        return int(self.words.sum()) - FIRST_WORD

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(np.cumsum(self.words), word_ids, "right")]

    def first_ids(self, counts: np.ndarray) -> np.ndarray:
        """For each count, return the smallest id among words with that count or a lower one."""
        return np.cumsum(self.words)[np.searchsorted(-self.counts[1:], -counts)]


class WordBlocks(NamedTuple):
    """Materialized document blocks, with ``tokens`` and ``distinct`` words summed over blocks."""

    rows: DataFrame
    tokens: int
    distinct: int


def build_word_blocks(
    workspace: Workspace, docs: DataFrame, words_per_block: int
) -> WordBlocks:
    """Group whole documents into dictionary-encoded blocks and materialize them.

    Each block holds its distinct words and each token's index into them. Texts are split on ASCII
    whitespace, with A to Z lower-cased. An end-of-text token is appended to each text.
    """
    schema = ddl_to_arrow_schema(BLOCK_SCHEMA)

    def tokenize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, BYTES_PER_WORD * words_per_block):
            words = split_words(block["text"].to_pylist(), WHITE_SPACE)
            keys = np.insert(words.keys, words.bounds[1:], END_KEY)
            first_indices, codes = distinct(keys)
            row = {
                "doc_ids": to_list_array(block["doc_id"], [0, len(block)]),
                "lengths": [words.counts + 1],
                "n_tokens": [len(keys)],
                "n_distinct": [len(first_indices)],
                "words": [pack_records([keys[first_indices], np.bincount(codes)])],
                "codes": [pack_records([codes.astype(np.int64)])],
            }
            yield pa.RecordBatch.from_pydict(row, schema)

    ship_library(docs.sparkSession)
    texts_df = ensure_parallelism(
        docs.select(F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"))
    )
    blocks_df = texts_df.mapInArrow(tokenize_blocks, BLOCK_SCHEMA).withColumn(
        "sender", F.monotonically_increasing_id()
    )
    stored_df = workspace.store(blocks_df, **packed.PARQUET_OPTIONS)
    return WordBlocks(
        stored_df, *stored_df.agg(total("n_tokens"), total("n_distinct")).first()
    )


def write_vocabulary(
    workspace: Workspace, blocks: WordBlocks, folder: str, records_per_shard: int
) -> int:
    """Write the vocabulary of ``blocks`` to a new ``folder`` and return the number of shards."""
    num_shards = packed.choose_shard_count(
        blocks.rows.sparkSession, blocks.distinct, records_per_shard
    )

    def unpack_word_counts(block: Row) -> tuple[Records, np.ndarray]:
        records = unpack_records(block["words"])
        return records[:1], records[1]

    def sort_by_frequency(keys: Records, counts: np.ndarray) -> Row:
        order = np.lexsort((keys[0], -counts))
        run_offsets = get_run_offsets(counts[order])
        steps = zip(
            counts[order[run_offsets[:-1]]].tolist(), np.diff(run_offsets).tolist()
        )
        return {
            "keys": pack_records(keys[:, order]),
            "steps": [(*step, 0) for step in steps],
        }

    aggregated_df = packed.sum_by_key(
        blocks.rows.select("words"),
        unpack_word_counts,
        lambda keys: packed.get_shard_ids(keys[0], num_shards),
        sort_by_frequency,
        f"keys binary, steps {FREQUENCY_STEPS_SCHEMA}",
    )
    counts_df = workspace.store(aggregated_df, **packed.PARQUET_OPTIONS)
    # Break ties by shard: among words with the same count, earlier shards get the lower ids.
    preceding_words = F.sum("words").over(
        Window.partitionBy("count").orderBy("shard")
    ) - F.col("words")
    step_list = F.collect_list(F.struct("count", "words", "earlier"))
    steps_df = (
        counts_df.select("shard", F.inline("steps"))
        .withColumn("earlier", preceding_words)
        .groupBy("shard")
        .agg(F.sort_array(step_list, asc=False).alias("steps"))
    )
    counts_df.drop("steps").join(steps_df, "shard").write.options(
        **packed.PARQUET_OPTIONS
    ).parquet(folder)
    workspace.release(counts_df)
    return num_shards


class Vocabulary:
    """Map words to ids using a vocabulary written by ``write_vocabulary``."""

    def __init__(self, spark: SparkSession, folder: str, num_shards: int):
        vocabulary_df = spark.read.schema(VOCABULARY_SCHEMA).parquet(folder)
        steps = (
            vocabulary_df.select(F.inline("steps"))
            .groupBy("count")
            .agg(F.sum("words"))
            .toArrow()
        )
        counts, run_lengths = (
            values.to_numpy() for values in steps.sort_by([("count", "descending")])
        )
        self.frequencies = Frequencies(
            np.append(0, counts), np.append(FIRST_WORD, run_lengths)
        )
        self.shared_frequencies = broadcast_frequencies = spark.sparkContext.broadcast(
            self.frequencies
        )

        def lookup_word_ids(shard: Row | None, keys: Records) -> list[np.ndarray]:
            if shard is None:
                return [np.full(keys.shape[1], UNKNOWN)]
            counts, run_lengths, preceding_words = np.array(
                [list(step.values()) for step in shard["steps"]]
            ).T
            id_offsets = (
                broadcast_frequencies.value.first_ids(counts)
                + preceding_words
                - sizes_to_offsets(run_lengths)[:-1]
            )
            word_ids = np.repeat(id_offsets, run_lengths) + np.arange(run_lengths.sum())
            indices = find_hashes(
                unpack_records(shard["keys"])[0].view(np.uint64),
                keys[0].view(np.uint64),
            )
            return [take_or_default(word_ids, indices, UNKNOWN)]

        self._shards = num_shards
        self._table = ShardedTable(
            vocabulary_df,
            lambda keys: packed.get_shard_ids(keys[0], num_shards),
            lookup_word_ids,
        )

    def encode(
        self,
        workspace: Workspace,
        blocks: WordBlocks,
        build_row: Callable[[Row, np.ndarray], Row],
        output_ddl: str,
    ) -> DataFrame:
        """Apply ``build_row`` to each block and its token ids, and materialize the result."""

        def encode_block(block: Row, word_ids: Records) -> Row:
            return build_row(block, word_ids[0][unpack_records(block["codes"])[0]])

        num_replicas = max(blocks.distinct // (self._shards * packed.SHARD_RECORDS), 1)
        encoded_df, intermediate_dfs = replace(self._table, copies=num_replicas).join(
            workspace,
            blocks.rows,
            lambda block: unpack_records(block["words"])[:1],
            encode_block,
            output_ddl,
        )
        encoded_df = workspace.store(encoded_df, **packed.PARQUET_OPTIONS)
        workspace.release(blocks.rows, *intermediate_dfs)
        return encoded_df
