"""Joins that handle null and skewed keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from cupel.functions.columns import all_of, column, total
from cupel.functions.hashing import row_hash
from cupel.settings import MAX_BROADCAST_BYTES, MAX_ROWS_PER_KEY

# A key with a smaller fraction of the rows cannot overload a task, even with 100,000 tasks.
MIN_HOT_SHARE = 1e-5

# Broadcast overhead per row and per value, in addition to the string length.
ROW_BYTES, VALUE_BYTES = 32, 8


def join_on(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        column(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def lookup(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join null-safely to a ``stored`` table with one row per key, handling skew in ``rows``.

    The table's size is checked first. A small table is broadcast to avoid shuffling ``rows``.
    Otherwise both sides are shuffled, with the hot keys of ``rows`` salted.
    """
    if can_broadcast(stored):
        return join_on(rows, F.broadcast(stored), keys, how)
    return salted_join(rows, stored, keys, find_hot_keys(rows, keys), how)


def can_broadcast(stored: DataFrame, rows: int | None = None) -> bool:
    """Return whether the uncompressed size of ``stored`` is within ``MAX_BROADCAST_BYTES``.

    File sizes are unreliable for this because repeated values compress to almost nothing. A large
    table's values are scanned only if its row count (``rows``, if known) is inconclusive.
    """
    max_bytes = MAX_BROADCAST_BYTES.of(stored.sparkSession)
    row_bytes = ROW_BYTES + VALUE_BYTES * len(stored.columns)
    column_sizes = [
        total(F.octet_length(column(field.name).cast("string")))
        for field in stored.schema
        if not isinstance(field.dataType, (BooleanType, DatetimeType, NumericType))
    ]
    if not column_sizes or estimate_size_bytes(stored) > max_bytes:
        if (stored.count() if rows is None else rows) * row_bytes > max_bytes:
            return False
    return (
        not column_sizes
        or sum(stored.agg(F.count("*") * row_bytes, *column_sizes).first()) <= max_bytes
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``. It runs no job and may be inaccurate."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return a mapping from each hot key's hash to its number of salt buckets.

    A key is hot if it has more than ``MAX_ROWS_PER_KEY`` rows and more than ``MIN_HOT_SHARE`` of
    all rows, which bounds the number of hot keys. Buckets are sized to fit the larger of the two
    thresholds.
    """
    key_counts = rows.groupBy(row_hash(keys).alias("key_hash")).count()
    share_threshold = key_counts.agg(F.sum("count") * MIN_HOT_SHARE).scalar()
    threshold = F.greatest(
        share_threshold, F.lit(MAX_ROWS_PER_KEY.of(rows.sparkSession))
    )
    bucket_counts = key_counts.select(
        "key_hash", F.ceil(F.col("count") / threshold).alias("parts")
    )
    return dict(bucket_counts.filter(F.col("parts") > 1).collect())


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    hot_keys: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Perform a null-safe join that spreads the ``hot_keys`` of ``rows`` across multiple tasks.

    Rows with a hot key are salted by partition id, and the matching row of ``lookup_df`` is
    replicated once per salt value. The join keys must have the same types on both sides.
    """
    if not hot_keys:
        return join_on(rows, lookup_df, keys, how)
    hot_keys_table = pa.table(
        {"_key_hash": list(hot_keys), "_parts": list(hot_keys.values())}
    )
    hot_keys_df = F.broadcast(rows.sparkSession.createDataFrame(hot_keys_table))
    is_hot = row_hash(keys) == F.col("_key_hash")
    num_buckets = F.coalesce("_parts", F.lit(1))
    salted_df = rows.join(hot_keys_df, is_hot, "left").select(
        *map(column, rows.columns),
        (F.spark_partition_id() % num_buckets).alias("_salt"),
    )
    replicated_df = lookup_df.join(hot_keys_df, is_hot, "left").select(
        *map(column, lookup_df.columns),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)).alias("_salt"),
    )
    return join_on(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")
