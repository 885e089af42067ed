"""Suggest validation rules that nearly all rows of a trusted table satisfy, for manual review."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType

from cupel.functions.columns import column, is_finite, quote_identifier
from cupel.functions.text import sql_literal
from cupel.operators.metrics import RULE_NAME, count_rule_failures
from cupel.operators.rules import sql_rule
from cupel.operators.sketches import find_frequent_values

# Minimum share of a column for a value to count as a category. This bounds the number of categories.
MIN_CATEGORY_SHARE = 0.01

# Fraction of values that a suggested range excludes from each tail.
TAIL_FRACTION = 0.001


class RuleSuggestion(NamedTuple):
    """A suggested rule, stored as the arguments to ``sql_rule``."""

    name: str
    fails_when: str
    columns: list[str]
    null_fails: bool = False


def suggest_rules(
    trusted_df: DataFrame, columns: Sequence[str], tolerance: float = 0.03
) -> list[RuleSuggestion]:
    """Suggest rules for ``columns``, each with a failure rate of at most roughly ``tolerance``.

    A column may get a not-null rule, plus the first that applies of an allowed-values, numeric
    range or fixed string length rule. The required summary statistics are computed in two scans.
    """
    data_types = {name: trusted_df.schema[name].dataType for name in columns}
    categorical_cols = [
        name
        for name in columns
        if isinstance(data_types[name], (StringType, IntegralType))
    ]
    frequent_values = (
        find_frequent_values(trusted_df, categorical_cols, MIN_CATEGORY_SHARE).collect()
        if categorical_cols
        else []
    )
    stats = trusted_df.agg(
        *(_build_column_stats(trusted_df, name, tolerance) for name in columns)
    ).first()
    return [
        suggestion
        for name, column_stats in zip(columns, stats)
        for suggestion in _suggest_column_rules(
            name, column_stats, frequent_values, tolerance
        )
    ]


def evaluate_suggestions(
    suggestions: Sequence[RuleSuggestion], df: DataFrame
) -> DataFrame:
    """Return each suggestion's condition and the number of rows in ``df`` it would quarantine."""
    map_literals = (
        F.lit(text)
        for name, fails_when, *_ in suggestions
        for text in (name, fails_when)
    )
    conditions = F.create_map(*map_literals).cast("map<string,string>")
    failure_counts = count_rule_failures(
        df, [sql_rule(*suggestion) for suggestion in suggestions]
    )
    return failure_counts.withColumn("fails_when", conditions[F.col(RULE_NAME)])


def _build_column_stats(df: DataFrame, name: str, tolerance: float) -> Column:
    value = column(name)
    data_type = df.schema[name].dataType
    value_bounds = length_bounds = F.lit(None)
    if isinstance(data_type, NumericType):
        value_bounds = F.percentile_approx(
            F.when(is_finite(value), value), [TAIL_FRACTION, 1 - TAIL_FRACTION]
        )
    elif isinstance(data_type, StringType):
        length_bounds = F.percentile_approx(
            F.length(value), [tolerance / 2, 1 - tolerance / 2]
        )
    return F.struct(
        F.count("*").alias("rows"),
        F.count(value).alias("values"),
        value_bounds.alias("limits"),
        length_bounds.alias("lengths"),
    )


def _suggest_column_rules(
    name: str, stats: Row, frequent_values: Sequence[Row], tolerance: float
) -> Iterator[RuleSuggestion]:
    if not stats.values:
        return
    quoted_name = quote_identifier(name)
    if stats.values >= stats.rows * (1 - tolerance):
        yield RuleSuggestion(
            f"{name}_present", f"{quoted_name} IS NULL", [name], null_fails=True
        )

    category_counts = {
        row.frequent_value: row.estimated_count
        for row in frequent_values
        if row.column_name == name
    }
    if sum(category_counts.values()) >= stats.values * (1 - tolerance):
        allowed_values = ", ".join(
            map(str if stats.limits else sql_literal, sorted(category_counts))
        )
        yield RuleSuggestion(
            f"{name}_known", f"{quoted_name} NOT IN ({allowed_values})", [name]
        )
    elif stats.limits:
        low, high = stats.limits
        yield RuleSuggestion(
            f"{name}_in_range", f"{quoted_name} NOT BETWEEN {low} AND {high}", [name]
        )
    elif stats.lengths and stats.lengths[0] == stats.lengths[1]:
        yield RuleSuggestion(
            f"{name}_length", f"length({quoted_name}) != {stats.lengths[0]}", [name]
        )
