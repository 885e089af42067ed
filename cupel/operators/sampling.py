"""Deterministic, exact-size samples and splits that depend only on row values and a seed."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.functions.hashing import row_hash
from cupel.operators.joins import join_on

BUCKET_BITS = 14


def sample_per_group(
    df: DataFrame, group_col: str, size: int, seed: int, count_as: str = "group_rows"
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per group of a deduplicated ``df``, adding group counts.

    Spark applies the rank limit before the shuffle, so a task sends at most ``size`` rows per
    group. For sizes above 1,000, raise ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    other_cols = [column(name) for name in df.columns if name != group_col]
    hash_window = Window.partitionBy(column(group_col)).orderBy(
        row_hash(df.columns, seed), *other_cols
    )
    sampled_df = df.withColumn("_rank", F.row_number().over(hash_window)).filter(
        F.col("_rank") <= size
    )
    group_counts = df.groupBy(column(group_col)).agg(F.count("*").alias(count_as))
    return join_on(sampled_df, group_counts, [group_col]).select(
        column(group_col), count_as, *other_cols
    )


def assign_random_splits(
    df: DataFrame,
    weights: Mapping[str, int],
    seed: int,
    output_col: str,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Randomly assign each row of a deduplicated ``df`` to a split, named in ``output_col``.

    Each split gets exactly ``row_count // sum(weights.values())`` times its weight in rows. The
    last split also gets the remainder.

    Splits are contiguous ranges in hash order, computed without a global sort. Rows are grouped
    into ``2 ** bucket_bits`` hash buckets, and bucket counts alone determine the split for nearly
    all of them. Only the few buckets that span a split boundary are shuffled and sorted.
    """
    *leading_splits, last_split = weights
    rows_per_weight = F.expr(f"_total div {sum(weights.values())}")

    def get_split_name(position: Column) -> Column:
        boundaries = zip(leading_splits, accumulate(weights.values()))
        return F.coalesce(
            *(
                F.when(position < rows_per_weight * end, name)
                for name, end in boundaries
            ),
            F.lit(last_split),
        )

    hashed_df = df.withColumn("_hash", row_hash(df.columns, seed))
    hashed_df = hashed_df.withColumn("_bucket", F.shiftright("_hash", 64 - bucket_bits))
    running_window = Window.orderBy("_bucket")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_offset = F.col("_first")
    bucket_stats = (
        hashed_df.groupBy("_bucket")
        .agg(F.count("*").alias("_size"))
        .withColumn("_first", F.sum("_size").over(running_window) - F.col("_size"))
        .withColumn("_total", F.sum("_size").over(full_window))
    )
    spans_boundary = get_split_name(bucket_offset) != get_split_name(
        bucket_offset + F.col("_size") - 1
    )
    input_cols = [column(name) for name in df.columns]
    rank = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_hash", *input_cols)
    )

    def assign_splits(bucket_filter: Column, position: Column) -> DataFrame:
        joined_df = hashed_df.join(
            F.broadcast(bucket_stats.filter(bucket_filter)), "_bucket"
        )
        return joined_df.withColumn("_position", position).select(
            *input_cols, get_split_name(F.col("_position")).alias(output_col)
        )

    return assign_splits(~spans_boundary, bucket_offset).unionByName(
        assign_splits(spans_boundary, bucket_offset + rank - 1)
    )
