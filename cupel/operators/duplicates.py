"""Exact deduplication and latest-version selection.

These functions use aggregations rather than windows, so duplicates are combined before the shuffle:
a row with a billion duplicates costs one shuffled row per task. Comparisons are null-safe, and
strings must match exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.functions.hashing import row_hash
from cupel.operators.joins import can_broadcast
from cupel.sources.scratch import materialize

COPY_COUNT = "copy_count"


def deduplicate(rows: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Remove duplicate rows. Among rows that differ only in ``ignore`` columns, keep the minimum."""
    # Unlike distinct(), groupBy supports map columns.
    return _aggregate_distinct_rows(rows, ignore, _copies=F.count("*")).select(
        *map(column, rows.columns)
    )


def get_new_rows(
    rows: DataFrame, existing_df: DataFrame, ignore: Sequence[str] = ()
) -> DataFrame:
    """Return ``deduplicate(rows, ignore)`` minus the rows in ``existing_df``, using one shuffle."""
    combined_df = rows.unionByName(
        existing_df.withColumn("_is_known", F.lit(True)), allowMissingColumns=True
    )
    distinct_df = _aggregate_distinct_rows(
        combined_df, ignore, _is_known=F.max("_is_known")
    )
    return distinct_df.filter(F.isnull("_is_known")).select(*map(column, rows.columns))


def get_dedup_columns(rows: DataFrame, ignore: Sequence[str] = ()) -> list[Column]:
    """Return the columns used to decide whether two rows are duplicates."""
    dedup_cols = [column(name) for name in rows.columns if name not in ignore]
    if not dedup_cols:
        raise ValueError("at least one column must be left to compare rows by")
    return dedup_cols


def count_copies(rows: DataFrame) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``copy_count``."""
    return rows.groupBy(*get_dedup_columns(rows)).agg(F.count("*").alias(COPY_COUNT))


def find_duplicate_rows(rows: DataFrame, is_quarantined: Column) -> DataFrame:
    """Return rows that occur more than once, with the number of duplicates that cleaning drops.

    Quarantined rows are not deduplicated, so ``dropped_count`` is 0 where ``is_quarantined`` is true.
    """
    dropped_count = F.when(is_quarantined, 0).otherwise(F.col(COPY_COUNT) - 1)
    return (
        count_copies(rows)
        .filter(F.col(COPY_COUNT) > 1)
        .withColumn("dropped_count", dropped_count)
    )


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows with duplicate ``keys``, plus any false positives from hash collisions.

    Most keys are unique. Filtering them out by shuffling 8-byte hashes leaves few rows for the more
    expensive exact comparison that must follow. If there are too many duplicate hashes to broadcast,
    all rows are returned, as filtering would then shuffle more data than it saves.
    """
    hashed_df = rows.withColumn("_hash", row_hash(keys))
    duplicate_hashes = (
        hashed_df.groupBy("_hash").count().filter(F.col("count") > 1).select("_hash")
    )
    duplicate_hashes = materialize(duplicate_hashes, "repeated")
    if not can_broadcast(duplicate_hashes):
        return rows
    return hashed_df.join(F.broadcast(duplicate_hashes), "_hash", "left_semi").drop(
        "_hash"
    )


def get_latest_versions(
    rows: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each value of ``keys``.

    Ties are broken by the highest values in column order, with nulls sorting lowest, so the result
    does not depend on input order.
    """
    sort_cols = [
        name for name in dict.fromkeys([order_col, *rows.columns]) if name not in keys
    ]
    return (
        rows.groupBy(*map(column, keys))
        .agg(F.max(F.struct(*map(column, sort_cols))).alias("_latest"))
        .select(*map(column, keys), "_latest.*")
        .select(*map(column, rows.columns))
    )


def _aggregate_distinct_rows(
    rows: DataFrame, ignore: Sequence[str], **aggregations: Column
) -> DataFrame:
    """Return each distinct row with the minimum of its ignored columns and the given ``aggregations``."""
    ignored_cols = [name for name in rows.columns if name in ignore]
    if len(ignored_cols) > 1:
        min_struct = F.min(F.struct(*map(column, ignored_cols)))
        aggregations |= {name: min_struct[name] for name in ignored_cols}
    else:
        # A plain min can use a hash aggregate, whereas min over a struct forces a sort aggregate.
        aggregations |= {name: F.min(column(name)) for name in ignored_cols}
    grouped = rows.groupBy(*get_dedup_columns(rows, list(aggregations)))
    return grouped.agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
