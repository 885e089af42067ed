"""Exact column profiling, used to choose and revise data quality rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cupel.functions.columns import column, explode_records, total


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and distinct counts for each column, plus type-specific statistics.

    String columns get a blank count and maximum length; other types get a minimum and maximum.
    All statistics are derived from per-column value counts computed in a single scan.
    """

    def build_profile(index: int, name: str) -> Column:
        value = column(name)
        is_current_column = F.col("_column") == index
        is_string = isinstance(df.schema[name].dataType, StringType)
        null = F.lit(None)
        blank_count = total("_rows", where=F.trim(value) == "") if is_string else null
        return F.struct(
            F.lit(name).alias("column_name"),
            total("_rows", where=is_current_column).alias("row_count"),
            total("_rows", where=is_current_column & value.isNull()).alias(
                "null_count"
            ),
            F.count(value).alias("distinct_count"),
            blank_count.cast("bigint").alias("blank_count"),
            (F.max(F.length(value)) if is_string else null)
            .cast("int")
            .alias("max_length"),
            (null if is_string else F.min(value)).cast("string").alias("min_value"),
            (null if is_string else F.max(value)).cast("string").alias("max_value"),
        )

    values = [column(name) for name in columns]
    grouping_indexes = [
        F.when(F.grouping(value) == 0, index) for index, value in enumerate(values)
    ]
    return (
        df.groupingSets([[value] for value in values], *values)
        .agg(
            F.coalesce(*grouping_indexes).alias("_column"), F.count("*").alias("_rows")
        )
        .agg(
            F.array(
                *(build_profile(index, name) for index, name in enumerate(columns))
            ).alias("profiles")
        )
        .select(F.inline("profiles"))
    )


def find_nonconforming_values(
    df: DataFrame, constraints: Mapping[str, Column]
) -> DataFrame:
    """Return values that violate their column's constraint, with row counts. Nulls are ignored."""
    violations = {
        name: F.when(~is_valid, column(name)) for name, is_valid in constraints.items()
    }
    return (
        df.select(_unpivot_values(violations))
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", F.col("value").alias("offending_value"))
        .agg(F.count("*").alias("row_count"))
    )


def compute_distribution_drift(
    df: DataFrame, month_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's monthly distribution drift against the previous non-empty month.

    ``drift`` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    value_counts = (
        df.select(month_col, _unpivot_values({name: column(name) for name in columns}))
        .groupBy(month_col, "column_name", "value")
        .count()
    )
    # One row per calendar month, so an unpartitioned window and a broadcast are both safe.
    month_window = Window.orderBy(month_col)
    monthly_totals = (
        value_counts.groupBy(month_col)
        .agg((F.sum("count") / len(columns)).alias("month_rows"))
        .withColumns(
            {
                "before": F.lag(month_col).over(month_window),
                "after": F.lead(month_col).over(month_window),
            }
        )
    )
    share = F.col("count") / F.col("month_rows")
    signed_shares = explode_records(
        [
            {
                month_col: F.col(month_col),
                "previous_month": F.col("before"),
                "share": share,
            },
            {
                month_col: F.col("after"),
                "previous_month": F.col(month_col),
                "share": -share,
            },
        ]
    )
    group_keys = [month_col, "column_name", "previous_month"]
    return (
        value_counts.join(F.broadcast(monthly_totals), month_col, "left")
        .select("column_name", "value", signed_shares)
        .dropna(subset=[month_col, "previous_month"])
        .groupBy(*group_keys, "value")
        .agg(
            F.abs(F.sum("share")).alias("change"), (F.min("share") > 0).alias("is_new")
        )
        .groupBy(*group_keys)
        .agg(
            F.least(F.sum("change") / 2, F.lit(1.0)).alias("drift"),
            F.count_if("is_new").alias("new_values"),
        )
    )


def _unpivot_values(values: Mapping[str, Column]) -> Column:
    return explode_records(
        {"column_name": name, "value": value.cast("string")}
        for name, value in values.items()
    )
