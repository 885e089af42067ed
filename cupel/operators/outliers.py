"""Outlier bounds for positive amounts, using iterative sigma clipping on a log scale.

Clipping takes dozens of iterations, and running a Spark job for each would be slow. Instead, each
pass aggregates a group's log amounts into narrow bins, and a single task clips whole bins for as
long as the result is exact. When a cutoff falls inside a bin, the next pass applies it to the
underlying amounts. The data type bounds the bin count: 1.3 million per group for ``decimal(10,2)``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cupel.functions.columns import is_finite, total
from cupel.operators.joins import lookup
from cupel.sources.scratch import materialize

BIN_WIDTH = 0.00001


def compute_outlier_bounds(
    df: DataFrame,
    group_col: str,
    value_col: str,
    sigma: float = 3.0,
    bin_width: float = BIN_WIDTH,
) -> DataFrame:
    """Return the range of ``value_col`` that remains in each group once sigma clipping converges.

    Each iteration permanently drops rows whose logarithm is more than ``sigma`` population standard
    deviations from the mean of the remaining rows. Only finite, positive values are considered.
    """
    if sigma < 1:
        raise ValueError("a cut below one deviation could leave no rows")
    value_counts = (
        df.filter((F.col(value_col) > 0) & is_finite(F.col(value_col)))
        .groupBy(group_col, value_col)
        .count()
    )
    amounts_df = materialize(
        value_counts.withColumn("log", F.log(value_col)), "amounts"
    )
    schema = StructType([amounts_df.schema[group_col]])
    schema.add("low", "double").add("high", "double").add("is_final", "boolean")
    is_inlier = F.col("log").between(F.col("low"), F.col("high"))

    converged_dfs, remaining_df = [], amounts_df
    while True:
        bins_df = _compute_bin_moments(remaining_df, group_col, bin_width)
        bounds_df = materialize(
            bins_df.groupBy(group_col).applyInArrow(_make_sigma_clipper(sigma), schema),
            "limits",
        )
        converged_dfs.append(bounds_df.filter("is_final"))
        unconverged_df = bounds_df.filter(~F.col("is_final"))
        if unconverged_df.isEmpty():
            break
        remaining_df = lookup(amounts_df, unconverged_df, [group_col]).filter(is_inlier)

    return (
        lookup(amounts_df, reduce(DataFrame.unionByName, converged_dfs), [group_col])
        .groupBy(group_col)
        .agg(
            total("count", where=is_inlier).alias("kept_rows"),
            total("count", where=~is_inlier).alias("outlier_rows"),
            F.min(F.when(is_inlier, F.col(value_col))).alias("lower_limit"),
            F.max(F.when(is_inlier, F.col(value_col))).alias("upper_limit"),
        )
    )


def _compute_bin_moments(
    amounts_df: DataFrame, group_col: str, bin_width: float
) -> DataFrame:
    """Compute each bin's moments about its minimum, to avoid losing precision on close amounts."""
    offset = F.col("offset")
    return (
        amounts_df.withColumn("cell", F.floor(F.col("log") / bin_width))
        .withColumn(
            "offset",
            F.col("log") - F.min("log").over(Window.partitionBy(group_col, "cell")),
        )
        .groupBy(group_col, "cell")
        .agg(
            F.sum("count").alias("rows"),
            F.sum(F.col("count") * offset).alias("offsets"),
            F.sum(F.col("count") * offset * offset).alias("squares"),
            F.min("log").alias("least"),
            F.max("log").alias("greatest"),
        )
    )


def _make_sigma_clipper(sigma: float) -> Callable[[pa.Table], pa.Table]:
    """Return a function that maps one group's bins to its bounds and a convergence flag."""
    # Values exactly on the cutoff are kept; the tolerance stops floating-point error from dropping them.
    sigma_with_tolerance = sigma * (1 + 1e-11)

    def clip(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("cell")
        counts, offset_sums, square_sums, bin_min, bin_max = (
            bins[name].to_numpy()
            for name in ("rows", "offsets", "squares", "least", "greatest")
        )
        bin_variance = np.maximum(square_sums / counts - (offset_sums / counts) ** 2, 0)
        inlier_mask = np.ones(len(counts), dtype=bool)
        while True:
            min_log = bin_min[inlier_mask].min()
            max_log = bin_max[inlier_mask].max()
            bin_mean = (bin_min - min_log) + offset_sums / counts
            mean = np.average(bin_mean, weights=counts * inlier_mask)
            variance = np.average(
                bin_variance + (bin_mean - mean) ** 2, weights=counts * inlier_mask
            )
            max_deviation = (
                np.inf
                if min_log == max_log
                else sigma_with_tolerance * np.sqrt(variance) + 1e-14
            )
            low = max(min_log, min_log + mean - max_deviation)
            high = min(max_log, min_log + mean + max_deviation)
            has_converged = bool(low == min_log and high == max_log)
            inlier_mask = (bin_max >= low) & (bin_min <= high)
            straddles_cutoff = inlier_mask & ((bin_min < low) | (bin_max > high))
            if has_converged or straddles_cutoff.any():
                group_key = {bins.column_names[0]: bins.column(0).slice(0, 1)}
                return pa.table(
                    group_key
                    | {"low": [low], "high": [high], "is_final": [has_converged]}
                )

    return clip
