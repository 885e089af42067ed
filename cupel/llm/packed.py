"""Aggregations and joins for records so small that Spark's per-row overhead would dominate.

An n-gram or a posting takes five to ten bytes here, versus about forty as a row. A task packs all
its records for one shard into a single binary value, which Spark shuffles, stores and retries like
any other value. Records are matrices of 64-bit integers, with one matrix row per field.

Each task sends each distinct key only once, so frequent keys do not cause skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.arrays import distinct, hash_rows, get_run_offsets, argsort_groups
from cupel.llm.tasks import ddl_to_arrow_schema, slice_batches, ship_library
from cupel.sources.scratch import SHUFFLE_CLEANUP_CONF, Workspace

# Target number of records that a task processes at once.
SHARD_RECORDS = 1_200_000

# Multi-megabyte rows need small batches and row groups, and are already compressed.
PACKED_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    **SHUFFLE_CLEANUP_CONF,
}
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}

MESSAGE_SCHEMA = "sender long, shard long, payload binary"

# Below this many records, a separate entropy table per byte plane costs more than it saves.
MIN_PLANE_BYTES = 256

Records = np.ndarray
Row = dict[str, object]


def pack_records(records: Sequence[np.ndarray]) -> bytes:
    """Compress records into a single payload, ordered by field and then by byte plane."""
    return next(_pack_slices(records, [0, len(records[0])]))


def unpack_records(*payloads: bytes) -> Records:
    """Decompress payloads that have the same fields and concatenate their records."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = []
    for header, group in groupby(payloads, lambda payload: payload[: payload[0] + 1]):
        widths = header[1:]
        bodies = (
            np.frombuffer(decompress(payload[len(header) :]), np.uint8)
            for payload in group
        )
        planes = np.concatenate(
            [body.reshape(sum(widths), -1) for body in bodies], axis=1
        )
        records = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
        positions = (
            (field, byte) for field, width in enumerate(widths) for byte in range(width)
        )
        for (field, byte), plane in zip(positions, planes):
            records[field, :, byte] = plane
        chunks.append(records.view("<i8")[:, :, 0])
    return chunks[0] if len(chunks) == 1 else np.concatenate(chunks, axis=1)


def choose_shard_count(spark: SparkSession, records: int, shard_records: int) -> int:
    """Return a shard count that bounds shard size and uses all cores, unless shards get tiny."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        math.ceil(records / shard_records),
        min(2 * cores, 8 * records // shard_records),
        1,
    )


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard id of each 64-bit hash."""
    return ((keys.view(np.uint64) >> 32) * num_shards >> 32).view(np.int64)


def map_packed_rows(
    rows: DataFrame, map_fn: Callable[[Row], Row], ddl: str
) -> DataFrame:
    """Apply ``map_fn`` to each packed row."""
    schema = ddl_to_arrow_schema(ddl)
    return _map_batches(
        rows, lambda row: pa.RecordBatch.from_pylist([map_fn(row)], schema), ddl
    )


def partition_records(
    records: Sequence[np.ndarray], shard_ids: np.ndarray, sender: int = 0
) -> pa.RecordBatch:
    """Return one ``MESSAGE_SCHEMA`` row per non-empty shard, preserving record order within it."""
    order = argsort_groups(shard_ids)
    offsets = get_run_offsets(shard_ids[order])
    payloads = list(
        _pack_slices([field.take(order) for field in records], offsets.tolist())
    )
    senders = np.full(len(payloads), sender)
    target_shards = shard_ids[order[offsets[:-1]]]
    columns = [senders, target_shards, pa.array(payloads, pa.binary())]
    return pa.record_batch(columns, names=["sender", "shard", "payload"])


def unpack_messages(messages: pa.Table) -> Records:
    return unpack_records(*messages["payload"].to_pylist())


def sum_by_key(
    rows: DataFrame,
    map_fn: Callable[[Row], tuple[Records, np.ndarray | None]],
    partitioner: Callable[[Records], np.ndarray],
    finalize_fn: Callable[[Records, np.ndarray], Row],
    ddl: str,
) -> DataFrame:
    """Sum the values that ``map_fn`` emits by key, or count the keys if the values are ``None``.

    ``partitioner`` maps each key to a shard. The result has one row per ``shard``. ``finalize_fn``
    builds the other columns, declared in ``ddl``, from the shard's distinct keys and their sums.
    """
    ddl = f"shard long, {ddl}"
    schema = ddl_to_arrow_schema(ddl)

    def aggregate(
        keys: Records, values: np.ndarray | None
    ) -> tuple[Records, np.ndarray]:
        first_indices, codes = distinct(hash_rows(keys))
        return keys.take(first_indices, axis=1), np.bincount(codes, values).astype(
            np.int64
        )

    def combine_and_partition(row: Row) -> pa.RecordBatch:
        keys, sums = aggregate(*map_fn(row))
        return partition_records([*keys, sums], partitioner(keys))

    def reduce_shard(messages: pa.Table) -> pa.Table:
        records = unpack_messages(messages)
        row = finalize_fn(*aggregate(records[:-1], records[-1]))
        return pa.Table.from_pylist(
            [{"shard": messages["shard"][0].as_py(), **row}], schema
        )

    return (
        _map_batches(rows, combine_and_partition, MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(reduce_shard, ddl)
    )


@dataclass(frozen=True)
class ShardedTable:
    """A materialized lookup table with one packed row per ``shard``.

    ``route`` maps each key to a shard, and ``answer`` looks keys up in that shard's row, which is
    ``None`` if the shard has no row. With multiple ``parts``, the table is partitioned by ``part``
    (the shard modulo ``parts``) and joined one partition at a time to reduce peak shuffle space.
    When the requests are much larger than the table, ``copies`` spreads them over that many
    replicas of each shard.
    """

    shards: DataFrame
    route: Callable[[Records], np.ndarray]
    answer: Callable[[Row | None, Records], Sequence[np.ndarray]]
    parts: int = 1
    copies: int = 1

    def join(
        self,
        workspace: Workspace,
        probe_df: DataFrame,
        key_fn: Callable[[Row], Records],
        finalize_fn: Callable[[Row, Records | None], Row],
        ddl: str,
    ) -> tuple[DataFrame, list[DataFrame]]:
        """Look up each probe row's ``key_fn`` keys and pass the row and values to ``finalize_fn``.

        ``probe_df`` must be materialized, with rows identified by ``sender``. A row without keys
        gets ``None`` as its values. Returns the result and the materialized responses, which can
        be released once the result has been written.
        """
        partitioner = self.route
        schema = ddl_to_arrow_schema(ddl)

        def merge_responses(probe: pa.Table, responses: pa.Table) -> pa.Table:
            (row,), values = probe.to_pylist(), None
            if len(responses):
                keys = key_fn(row)
                first_indices, codes = distinct(hash_rows(keys))
                positions = np.empty(len(first_indices), np.int64)
                positions[
                    argsort_groups(partitioner(keys.take(first_indices, axis=1)))
                ] = np.arange(len(first_indices))
                values = unpack_messages(responses.sort_by("shard")).take(
                    positions[codes], axis=1
                )
            return pa.Table.from_pylist([finalize_fn(row, values)], schema)

        response_dfs = [
            workspace.store(self._replies(probe_df, key_fn, part), **PARQUET_OPTIONS)
            for part in range(self.parts)
        ]
        grouped_responses = reduce(lambda acc, df: acc.union(df), response_dfs).groupBy(
            "sender"
        )
        return (
            probe_df.groupBy("sender")
            .cogroup(grouped_responses)
            .applyInArrow(merge_responses, ddl),
            response_dfs,
        )

    def _replies(
        self, probe_df: DataFrame, key_fn: Callable[[Row], Records], part: int
    ) -> DataFrame:
        partitioner = self.route
        lookup_fn = self.answer
        num_parts = self.parts
        schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)

        def build_requests(row: Row) -> pa.RecordBatch:
            keys = key_fn(row)
            shard_ids = partitioner(keys)
            part_indices = np.flatnonzero(shard_ids % num_parts == part)
            first_indices = part_indices[
                distinct(hash_rows(keys.take(part_indices, axis=1)))[0]
            ]
            return partition_records(
                keys.take(first_indices, axis=1),
                shard_ids[first_indices],
                row["sender"],
            )

        def build_responses(shard: pa.Table, requests: pa.Table) -> pa.Table:
            if not len(requests):
                return schema.empty_table()
            request_keys = [
                unpack_records(payload) for payload in requests["payload"].to_pylist()
            ]
            offsets = np.cumsum([0, *(keys.shape[1] for keys in request_keys)]).tolist()
            request_keys = np.concatenate(request_keys, axis=1)
            values = lookup_fn(
                shard.to_pylist()[0] if len(shard) else None, request_keys
            )
            payloads = list(_pack_slices(values, offsets))
            return pa.table(
                [requests["sender"], requests["shard"], payloads], schema=schema
            )

        shards_df = (
            self.shards.filter(F.col("part") == part) if num_parts > 1 else self.shards
        )
        replicated_df = shards_df.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(self.copies - 1)))
        )
        salt = F.pmod(F.hash("sender"), F.lit(self.copies))
        grouped_requests = (
            _map_batches(probe_df, build_requests, MESSAGE_SCHEMA)
            .withColumn("copy", salt)
            .groupBy("shard", "copy")
        )
        return (
            replicated_df.groupBy("shard", "copy")
            .cogroup(grouped_requests)
            .applyInArrow(build_responses, MESSAGE_SCHEMA)
        )


def _map_batches(
    rows: DataFrame, map_fn: Callable[[Row], pa.RecordBatch], ddl: str
) -> DataFrame:
    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (map_fn(row.to_pylist()[0]) for row in slice_batches(batches, 1))

    ship_library(rows.sparkSession)
    return rows.mapInArrow(map_partition, ddl)


def _pack_slices(
    records: Sequence[np.ndarray], offsets: Sequence[int]
) -> Iterator[bytes]:
    """Yield one payload per slice: field count, byte width of each field, and a Zstandard frame."""
    fields = [np.ascontiguousarray(field).view("<u8") for field in records]
    widths = [(int(field.max(initial=1)).bit_length() + 7) // 8 for field in fields]
    planes = np.array(
        [
            field.view(np.uint8)[byte::8]
            for field, width in zip(fields, widths)
            for byte in range(width)
        ]
    )
    # Planes rarely repeat sequences and gain mostly from entropy coding, so limit match search.
    params = zstandard.ZstdCompressionParameters.from_level(1, hash_log=8, min_match=7)
    header = bytes([len(widths), *widths])
    compressor = zstandard.ZstdCompressor(compression_params=params)
    for start, end in pairwise(offsets):
        if end - start < MIN_PLANE_BYTES:
            yield header + compressor.compress(planes[:, start:end].tobytes())
            continue
        stream = compressor.compressobj(len(planes) * (end - start))
        chunks = [header]
        for plane in planes[:, start:end]:
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        yield b"".join([*chunks, stream.flush()])
