"""Single-scan approximate aggregations that shuffle fixed-size sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column, explode_records, total
from cupel.functions.hashing import row_hash

# HyperLogLog with 2 ** 14 registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14

# Number of intermediate groups used to merge table-wide sketches before the final merge.
MERGE_GROUPS = 256


def estimate_distinct_counts(
    df: DataFrame, group_col: str, measures: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Return row counts and approximate distinct counts per group, plus a grand total row.

    ``group_col`` is null in the grand total row. ``measures`` maps an output name to a single
    column (nulls are excluded) or a list of columns (all combinations count, including nulls).
    """
    group_sketches = df.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        *(_build_hll_sketch(columns).alias(name) for name, columns in measures.items()),
    )
    grand_total = group_sketches.agg(
        total("row_count").alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in measures),
    )
    return group_sketches.unionByName(
        grand_total, allowMissingColumns=True
    ).withColumns({name: F.hll_sketch_estimate(name) for name in measures})


def estimate_rolling_distinct_counts(
    df: DataFrame, date_col: str, value_col: str, windows: Mapping[str, int]
) -> DataFrame:
    """Estimate distinct counts over trailing windows for each date present in ``df``.

    ``windows`` maps an output name to a length in calendar days, including the current day. One
    sketch is built per day, and only the sketches are replicated to subsequent days.
    """
    age = F.col("age")

    def estimate_for_window(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age < days, F.col("sketch")))
        )

    return (
        df.filter(F.col(date_col).isNotNull())
        .groupBy(date_col)
        .agg(_build_hll_sketch(value_col).alias("sketch"))
        .withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows.values()) - 1)))
        )
        .groupBy(F.date_add(date_col, age).alias(date_col))
        .agg(
            F.min(age).alias("age"),
            *(estimate_for_window(windows[name]).alias(name) for name in windows),
        )
        .filter(age == 0)
        .drop("age")
    )


def estimate_quantiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float = 0.0004,
) -> DataFrame:
    """Estimate quantiles per group as observed values within ``rank_error`` of the target rank."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        df.groupBy(group_col)
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.002
) -> DataFrame:
    """Find every value that makes up more than ``share`` of its column's non-null values.

    No value below ``share / 2`` is returned, and the count error is less than ``share / 4`` of the
    non-null count. These bounds come from the Misra-Gries summary, so they are guaranteed.
    """
    max_items_tracked = math.ceil(16 / share)
    k = math.ceil(2 / share)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), F.lit(max_items_tracked)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    return (
        df.select(
            explode_records(
                {"column_name": name, "value": column(name).cast("string")}
                for name in columns
            )
        )
        .filter(F.col("value").isNotNull())
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("values"))
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("values").alias("values"))
        .select(
            "column_name",
            "values",
            F.inline(top_k).alias("frequent_value", "estimated_count"),
        )
        .filter(F.col("estimated_count") > F.col("values") * 0.75 * share)
        .drop("values")
    )


def _build_hll_sketch(columns: str | Sequence[str]) -> Column:
    # Hashing first also counts empty strings, which the sketch would otherwise ignore.
    if isinstance(columns, str):
        key = F.when(column(columns).isNotNull(), F.xxhash64(column(columns)))
    else:
        key = row_hash(columns)
    return F.hll_sketch_agg(key, HLL_PRECISION)
