"""Store a tokenized corpus as wavelet matrix shards that support both decoding and search.

The corpus is a single stream of token ids, sorted by ``doc_id``. The output folder contains:

- ``shards/``: one Zstandard-compressed Parquet file per shard. Its single row holds the shard's bit
  planes with their rank directories, and the ids and lengths of its documents;
- ``starts/``: the offset of each shard in the token stream. It is written last.

Both are committed by Spark's writers, so task retries never leave duplicate or partial shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.arrays import sizes_to_offsets, to_list_array
from cupel.llm.documents import MEGABYTE, to_utf8_bytes
from cupel.llm.json_tokenizer import worker_tokenizer
from cupel.llm.tasks import (
    Columns,
    ddl_to_arrow_schema,
    slice_batches,
    ship_library,
    iter_text_blocks,
)
from cupel.llm.wavelet import BitPlane, WaveletMatrix
from cupel.operators.joins import lookup
from cupel.settings import overridden
from cupel.sources.scratch import write_and_reread

# A shard id has the writing task's partition id in its high bits and a sequence number in the rest.
SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, planes array<binary>"
SHARD_OFFSETS_SCHEMA = "shard long, shard_start long, shard_end long"
TASK_SHIFT = 32

SHARDS_PER_TASK = 4
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    shard_bytes: int = 8 * MEGABYTE,
) -> TokenShards:
    """Tokenize ``docs`` into a new ``folder``, with about ``shard_bytes`` of text per shard.

    Every document ends with ``eos_token_id``; a null or empty text produces only that token.
    Documents are never split across shards. Null ids sort first, and rows with the same id are
    ordered by a hash of their text.
    """
    if not 0 <= eos_token_id < 1 << 31:
        raise ValueError("end_id must be a non-negative 32-bit integer")
    spark = docs.sparkSession
    schema = ddl_to_arrow_schema(SHARD_SCHEMA)
    ship_library(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def build_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << TASK_SHIFT
        for shard_id, block in enumerate(
            iter_text_blocks(batches, shard_bytes), first_shard_id
        ):
            token_ids = worker_tokenizer(tokenizer_json.value).encode(
                block["text"].to_pylist()
            )
            doc_offsets = token_ids.offsets.to_numpy()
            stream = np.insert(
                token_ids.values.to_numpy(), doc_offsets[1:], eos_token_id
            )
            row = {
                "shard": [shard_id],
                "n_tokens": [len(stream)],
                "doc_ids": to_list_array(block["doc_id"], [0, len(block)]),
                "lengths": [np.diff(doc_offsets).astype(np.int64) + 1],
                "planes": [[plane.stored for plane in WaveletMatrix.of(stream).planes]],
            }
            yield pa.RecordBatch.from_pydict(row, schema)

    encoded_df = _sort_by_doc_id(docs, SHARDS_PER_TASK * shard_bytes).mapInArrow(
        build_shards, SHARD_SCHEMA
    )
    with overridden(spark, SMALL_BATCH_CONF):
        shards_df = write_and_reread(
            encoded_df, f"{folder}/shards", compression="zstd", maxRecordsPerFile="1"
        )
    _starts(shards_df).write.parquet(f"{folder}/starts")
    return TokenShards(spark, folder)


class TokenShards:
    """Read and search the shards written by ``write_token_shards``."""

    def __init__(self, spark: SparkSession, folder: str):
        ship_library(spark)
        self._shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
        self._starts = spark.read.schema(SHARD_OFFSETS_SCHEMA).parquet(
            f"{folder}/starts"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` in the stream, ``n_tokens`` and ``ids``.

        The ids are little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
        """

        def decode_documents(shard: dict, matrix: WaveletMatrix) -> Columns:
            doc_offsets = sizes_to_offsets(shard["lengths"])
            ids_per_doc = np.split(matrix.values().astype("<u4"), doc_offsets[1:-1])
            return {
                "doc_id": shard["doc_ids"],
                "start": doc_offsets[:-1],
                "n_tokens": shard["lengths"],
                "ids": [token_ids.tobytes() for token_ids in ids_per_doc],
            }

        docs_df = _map_shards(
            self._shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )
        return self._in_stream(docs_df, "start")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the ``count`` of each ``token_id``, using two rank queries per plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(_: dict, matrix: WaveletMatrix) -> Columns:
            return {
                "token_id": unique_ids,
                "count": [matrix.count(token_id) for token_id in unique_ids],
            }

        shard_counts_df = _map_shards(
            self._shards, count_tokens, "token_id long, count long"
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each stream ``position`` of a token, with its ``doc_id`` and document ``offset``."""

        def find_occurrences(shard: dict, matrix: WaveletMatrix) -> Columns:
            doc_offsets = sizes_to_offsets(shard["lengths"])
            positions = matrix.occurrences(token_id)
            doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
            doc_ids = pa.array(shard["doc_ids"], pa.int64()).take(doc_indices)
            return {
                "position": positions,
                "doc_id": doc_ids,
                "offset": positions - doc_offsets[doc_indices],
            }

        occurrences_df = _map_shards(
            self._shards, find_occurrences, "position long, doc_id long, offset long"
        )
        return self._in_stream(occurrences_df, "position")

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in the range ``[start, end)``.

        Only shards that overlap the range are read. Positions outside the stream produce no rows.
        """
        overlapping_df = self._starts.filter(
            (F.col("shard_start") < end) & (F.col("shard_end") > start)
        )
        first_shard, first_start, last_shard, last_start = overlapping_df.agg(
            F.min("shard"), F.min("shard_start"), F.max("shard"), F.max("shard_start")
        ).first()

        def read_range(shard: dict, matrix: WaveletMatrix) -> Columns:
            local_start = (
                max(start - first_start, 0) if shard["shard"] == first_shard else 0
            )
            local_end = (
                end - last_start if shard["shard"] == last_shard else shard["n_tokens"]
            )
            positions = np.arange(local_start, min(local_end, shard["n_tokens"]))
            id_chunks = map(
                matrix.access, np.array_split(positions, len(positions) // 65_536 + 1)
            )
            return {"position": positions, "token_id": np.concatenate(list(id_chunks))}

        shards_df = self._shards.filter(
            F.col("shard").between(F.lit(first_shard), F.lit(last_shard))
        )
        tokens_df = _map_shards(shards_df, read_range, "position long, token_id long")
        return self._in_stream(tokens_df, "position")

    def _in_stream(self, df: DataFrame, position_col: str) -> DataFrame:
        """Convert ``position_col`` from shard-local positions to global stream positions."""
        joined_df = lookup(df, self._starts.drop("shard_end"), ["shard"])
        shifted_df = joined_df.withColumn(
            position_col, F.col(position_col) + F.col("shard_start")
        )
        return shifted_df.drop("shard", "shard_start")


def _map_shards(
    shards_df: DataFrame,
    func: Callable[[dict, WaveletMatrix], Columns],
    output_ddl: str,
) -> DataFrame:
    schema = ddl_to_arrow_schema(output_ddl)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in slice_batches(batches, 1):
            (shard,) = row.to_pylist()
            planes = [BitPlane(buffer, shard["n_tokens"]) for buffer in shard["planes"]]
            result = pa.RecordBatch.from_pydict(
                func(shard, WaveletMatrix(planes)), schema
            )
            yield result.append_column(
                "shard", pa.array(np.full(len(result), shard["shard"]))
            )

    return shards_df.mapInArrow(process_batches, f"{output_ddl}, shard long")


def _sort_by_doc_id(docs: DataFrame, partition_bytes: int) -> DataFrame:
    texts_df = docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text")
    )
    (total_bytes,) = texts_df.agg(total(F.octet_length("text") + 32)).first()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(total_bytes / partition_bytes),
        min(parallelism, total_bytes // MEGABYTE),
        1,
    )
    # The last key lets range partitioning split any number of duplicate rows, which limits skew.
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    partitioned_df = texts_df.withColumns(tiebreakers).repartitionByRange(
        num_partitions, "doc_id", *tiebreakers
    )
    return partitioned_df.sortWithinPartitions("doc_id", *tiebreakers).drop(
        *tiebreakers
    )


def _starts(shards_df: DataFrame) -> DataFrame:
    """Compute shard offsets with a two-level prefix sum, so the global window has one row per task."""

    def exclusive_prefix_sum(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    shard_sizes_df = shards_df.select(
        F.shiftright("shard", TASK_SHIFT).alias("task"), "shard", "n_tokens"
    )
    task_sizes_df = shard_sizes_df.groupBy("task").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    task_starts_df = task_sizes_df.select(
        "task", exclusive_prefix_sum(Window.orderBy("task")).alias("task_start")
    )
    start = F.col("task_start") + exclusive_prefix_sum(
        Window.partitionBy("task").orderBy("shard")
    )
    return shard_sizes_df.join(task_starts_df, "task").select(
        "shard",
        start.alias("shard_start"),
        (start + F.col("n_tokens")).alias("shard_end"),
    )
