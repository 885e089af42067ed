"""Split any table into clean rows and quarantined rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import any_of
from cupel.operators.duplicates import deduplicate
from cupel.operators.rules import REASON_SEPARATOR, Rule, get_applicable_rules

FAILURE_REASON_COL = "dq_failure_reason"


class ValidationSplit(NamedTuple):
    clean: DataFrame
    quarantine: DataFrame


def fails_any_rule(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Return a non-null predicate that is true for rows of ``df`` that fail at least one rule."""
    return any_of(rule.fails for rule in get_applicable_rules(rules, df))


def with_failure_reasons(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add a column listing each row's failed rules in rule order, or null if the row is valid."""
    return df.withColumn(
        FAILURE_REASON_COL,
        F.when(fails_any_rule(df, rules), _build_failure_reason(df, rules)),
    )


def failed_rule_names() -> Column:
    """Split a quarantined row's failure reason into an array of rule names."""
    return F.split(FAILURE_REASON_COL, REASON_SEPARATOR)


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass every rule, including duplicates."""
    return df.filter(~fails_any_rule(df, rules))


def filter_invalid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return invalid rows with their failure reasons. Duplicates are kept, so no shuffle is needed."""
    return df.filter(fails_any_rule(df, rules)).withColumn(
        FAILURE_REASON_COL, _build_failure_reason(df, rules)
    )


def deduplicate_valid_rows(
    df: DataFrame, rules: Sequence[Rule], ignore_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the valid rows, deduplicated on all columns except ``ignore_cols``."""
    return deduplicate(filter_valid_rows(df, rules), ignore_cols)


def split(
    df: DataFrame, rules: Sequence[Rule], ignore_cols: Sequence[str] = ()
) -> ValidationSplit:
    """Split ``df`` into clean and quarantined rows. Every input row maps to exactly one side."""
    return ValidationSplit(
        deduplicate_valid_rows(df, rules, ignore_cols), filter_invalid_rows(df, rules)
    )


def union_layers(**layers: DataFrame) -> DataFrame:
    """Union DataFrames by name, labeling rows with their keyword in a leading ``layer`` column."""
    labeled_dfs = [
        df.select(F.lit(name).alias("layer"), "*") for name, df in layers.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labeled_dfs
    )


def _build_failure_reason(df: DataFrame, rules: Sequence[Rule]) -> Column:
    rule_names = [
        F.when(rule.fails, rule.name) for rule in get_applicable_rules(rules, df)
    ]
    return F.concat_ws(REASON_SEPARATOR, *rule_names)
