"""Nearest-neighbour search by cosine similarity, using randomly rotated one-bit codes.

Based on Gao and Long, "RaBitQ: quantizing high-dimensional vectors with a theoretical error bound"
(SIGMOD 2024). Each unit vector's residual from a centroid is randomly rotated and quantized to its
sign bits. Together with three correction scalars, these give an unbiased estimate of any inner
product and a bound on its error. A vector is scored exactly only if its upper bound reaches the
k-th best exact score.

All vectors are indexed in blocks of bounded size. Each pair of query block and index block is
searched in a separate task, and only its top k results per query are shuffled.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import is_finite
from cupel.llm.arrays import get_run_offsets
from cupel.llm.tasks import ddl_to_arrow_schema, ship_library
from cupel.operators.joins import lookup
from cupel.sources.scratch import materialize

# One row per block. ``scalars`` holds each vector's shift, scale and error.
INDEX_SCHEMA = (
    "dimension int, block long, vec_ids binary, centre binary, codes binary, scalars binary, "
    "vectors binary"
)
NEIGHBOURS_SCHEMA = "query_id long, query_hash long, vec_id long, score double"

# Low-dimensional vectors are rotated into this many dimensions, as longer codes have tighter bounds.
MIN_CODE_BITS = 256
ROTATION_SEED = 0

# Target number of elements in a block of vectors and in a task's working array.
BLOCK_VALUES = WORKING_VALUES = 1 << 20

# Allows for rounding error in single-precision estimates.
ROUNDING_TOLERANCE = 1e-5


def build_index(vectors: DataFrame, block_values: int = BLOCK_VALUES) -> DataFrame:
    """Index all valid rows of ``vec_id`` and ``embedding``. The result can be persisted as is.

    A row is skipped if its id or vector is null, or if the vector is all zeros or contains a null
    or non-finite value. Duplicate rows are indexed once per occurrence.
    """
    ship_library(vectors.sparkSession)
    schema = ddl_to_arrow_schema(INDEX_SCHEMA)

    def encode_block(rows: pa.Table) -> pa.Table:
        embeddings = _to_scaled_matrix(rows["embedding"])
        unit_vectors = embeddings / _compute_row_norms(embeddings)[:, None]
        centroid = unit_vectors.mean(axis=0)
        residuals = unit_vectors - centroid
        rotated = residuals @ _build_rotation_matrix(len(centroid))
        num_bits = rotated.shape[1]
        residual_norms = _compute_row_norms(residuals)
        # Cosine similarity between a residual and its code, typically about 0.8.
        code_cosine = (
            np.abs(rotated).sum(axis=1)
            / np.maximum(residual_norms, 1e-300)
            / math.sqrt(num_bits)
        )
        code_cosine = np.clip(code_cosine, 1 / math.sqrt(num_bits), 1)
        scale = residual_norms / (code_cosine * math.sqrt(num_bits))
        error = (
            residual_norms
            * np.sqrt((1 - code_cosine**2) / (num_bits - 1))
            / code_cosine
        )
        arrays = {
            "vec_ids": rows["vec_id"].to_numpy(),
            "centre": centroid,
            "codes": np.packbits(rotated > 0, axis=1),
            "scalars": np.array([residuals @ centroid, scale, error], np.float32),
            "vectors": embeddings,
        }
        block = {"dimension": len(centroid), "block": rows["block"][0].as_py()}
        block |= {name: array.tobytes() for name, array in arrays.items()}
        return pa.Table.from_pylist([block], schema)

    blocks = _assign_blocks(_filter_valid_vectors(vectors), block_values, "block")
    return materialize(
        blocks.groupBy("dimension", "block").applyInArrow(encode_block, INDEX_SCHEMA),
        "codes",
    )


def nearest(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    confidence: float = 3.5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each valid query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` has the same columns as
    the indexed rows. The score is the exact cosine similarity, with ties broken by the smaller id.
    Candidates must have the query's dimension and a different id. Identical queries are
    deduplicated, and different query vectors with the same id are ranked separately.

    ``confidence`` is the width of the error bound in standard deviations. At 3.5, a true neighbour
    is missed with a probability below 0.03%.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(index.sparkSession)
    schema = ddl_to_arrow_schema(NEIGHBOURS_SCHEMA)

    def search_blocks(index_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        results = []
        for block in map(_IndexBlock, index_rows.to_pylist()):
            for batch in query_rows.to_batches(
                max(WORKING_VALUES // len(block.vec_ids), 1)
            ):
                query_ids = batch["vec_id"].to_numpy()
                query_hashes = batch["query_hash"].to_numpy()
                rows, vec_ids, scores = block.nearest(
                    query_ids, _to_scaled_matrix(batch["embedding"]), k, confidence
                )
                results.append(
                    pa.record_batch(
                        [query_ids[rows], query_hashes[rows], vec_ids, scores], schema
                    )
                )
        return pa.Table.from_batches(results, schema)

    query_blocks = _assign_blocks(
        _filter_valid_vectors(queries).distinct(), block_values, "query_block"
    )
    query_blocks = materialize(
        query_blocks.withColumn("query_hash", F.xxhash64("embedding")), "queries"
    )
    cogroup_keys = ["dimension", "block", "query_block"]
    candidates = (
        _replicate_per_block(index, query_blocks, "query_block")
        .groupBy(cogroup_keys)
        .cogroup(
            _replicate_per_block(query_blocks, index, "block").groupBy(cogroup_keys)
        )
        .applyInArrow(search_blocks, NEIGHBOURS_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


class _IndexBlock:
    """One row of the index, deserialized for searching."""

    def __init__(self, row: dict):
        self.vec_ids = np.frombuffer(row["vec_ids"], np.int64)
        num_vectors = len(self.vec_ids)
        self.centre = np.frombuffer(row["centre"])
        self.vectors = np.frombuffer(row["vectors"]).reshape(num_vectors, -1)
        self.norms = _compute_row_norms(self.vectors)
        scalars = np.frombuffer(row["scalars"], np.float32)
        self.shift, self.scale, self.error = scalars.reshape(3, -1)
        bits = np.unpackbits(np.frombuffer(row["codes"], np.uint8)).reshape(
            num_vectors, -1
        )
        self.signs = bits.T.astype(np.float32) * 2 - 1

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, confidence: float
    ) -> tuple:
        """Return this block's top ``k`` per query as (query row indices, vector ids, cosines)."""
        query_norms = _compute_row_norms(queries)

        def compute_cosines(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
            num_chunks = len(rows) * queries.shape[1] // WORKING_VALUES + 1
            chunks = zip(
                np.array_split(rows, num_chunks), np.array_split(columns, num_chunks)
            )
            dot_products = [
                (queries[row] * self.vectors[column]).sum(axis=1)
                for row, column in chunks
            ]
            return np.concatenate(dot_products) / (
                query_norms[rows] * self.norms[columns]
            )

        upper_bounds = self._upper_bounds(queries / query_norms[:, None], confidence)
        is_self_match = query_ids[:, None] == self.vec_ids
        upper_bounds[is_self_match] = -np.inf
        shortlist_size = min(k, len(self.vec_ids))
        rows = np.repeat(np.arange(len(query_ids)), shortlist_size)
        columns = np.argpartition(upper_bounds, -shortlist_size, axis=1)[
            :, -shortlist_size:
        ].ravel()
        shortlist_scores = np.where(
            is_self_match[rows, columns], -2, compute_cosines(rows, columns)
        )
        rows, columns = np.nonzero(
            upper_bounds
            >= shortlist_scores.reshape(-1, shortlist_size).min(axis=1)[:, None]
        )
        scores = compute_cosines(rows, columns)
        vec_ids = self.vec_ids[columns]
        offsets = get_run_offsets(rows)
        ranks = np.arange(len(rows)) - np.repeat(offsets[:-1], np.diff(offsets))
        top_k = np.lexsort((vec_ids, -scores, rows))[ranks < k]
        return rows[top_k], vec_ids[top_k], scores[top_k]

    def _upper_bounds(self, unit_queries: np.ndarray, confidence: float) -> np.ndarray:
        residuals = unit_queries - self.centre
        rotated = (residuals @ _build_rotation_matrix(len(self.centre))).astype(
            np.float32
        )
        estimates = (rotated @ self.signs) * self.scale + self.shift
        estimates += (unit_queries @ self.centre + ROUNDING_TOLERANCE).astype(
            np.float32
        )[:, None]
        return estimates + np.outer(
            (confidence * _compute_row_norms(residuals)).astype(np.float32), self.error
        )


@lru_cache(maxsize=4)
def _build_rotation_matrix(dimension: int) -> np.ndarray:
    """Build a random isometry from ``dimension`` to the code length, identical on every machine."""
    num_bits = max(MIN_CODE_BITS, 64 * math.ceil(dimension / 64))
    gaussian = np.random.RandomState(ROTATION_SEED).standard_normal(
        (num_bits, dimension)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack vectors as rows, each scaled by a power of two to avoid overflow and preserve cosines."""
    values = pa.chunked_array(embeddings).combine_chunks().flatten().to_numpy()
    matrix = values.reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt((matrix * matrix).sum(axis=1))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite_number(value: Column) -> Column:
        return value.isNotNull() & is_finite(value)

    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_valid = F.forall("embedding", is_finite_number) & F.exists(
        "embedding", lambda value: value != 0
    )
    valid_df = typed_df.filter(F.col("vec_id").isNotNull() & is_valid)
    return valid_df.withColumn("dimension", F.size("embedding"))


def _assign_blocks(df: DataFrame, block_values: int, block_col: str) -> DataFrame:
    """Hash rows into blocks per dimension. Duplicate rows are spread out like any other rows."""
    num_blocks = F.ceil(
        F.sum(F.greatest("dimension", F.lit(MIN_CODE_BITS // 2))) / block_values
    )
    block_counts = materialize(
        df.groupBy("dimension").agg(num_blocks.alias("blocks")), "sizes"
    )
    block_id = F.pmod(
        F.xxhash64("vec_id", "embedding", F.spark_partition_id()), "blocks"
    )
    return (
        lookup(df, block_counts, ["dimension"])
        .withColumn(block_col, block_id)
        .drop("blocks")
    )


def _replicate_per_block(
    df: DataFrame, other_df: DataFrame, block_col: str
) -> DataFrame:
    """Replicate each row of ``df`` once per block of ``other_df`` with the same dimension."""
    max_block_ids = other_df.groupBy("dimension").agg(F.max(block_col).alias(block_col))
    block_ids = F.explode(F.sequence(F.lit(0).cast("long"), block_col))
    return lookup(df, max_block_ids, ["dimension"]).withColumn(block_col, block_ids)
