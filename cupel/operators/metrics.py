"""Data quality metrics: rule failure and duplicate counts, overall, by segment and over time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import any_of, column, explode_records, total
from cupel.operators.duplicates import get_dedup_columns
from cupel.operators.rules import Rule, get_applicable_rules
from cupel.operators.validation import (
    FAILURE_REASON_COL,
    failed_rule_names,
    fails_any_rule,
    union_layers,
)

RULE_NAME = "rule_name"
FAILED_COUNT = "failed_record_count"

# Metric name for the duplicate count, which is logged alongside the rule failure counts.
DUPLICATES_REMOVED = "duplicate_rows_removed"


def count_rule_failures(
    rows: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()
) -> DataFrame:
    """Return total and failed row counts per group and rule, including rules with no failures."""
    rules = get_applicable_rules(rules, rows)
    failure_counts = F.array(*(F.count_if(rule.fails) for rule in rules)).cast(
        "array<bigint>"
    )
    rule_names = F.lit([rule.name for rule in rules]).cast("array<string>")
    return (
        rows.groupBy(*map(column, by))
        .agg(
            F.count("*").alias("row_count"),
            F.map_from_arrays(rule_names, failure_counts).alias("failures"),
        )
        .select("*", F.explode("failures").alias(RULE_NAME, FAILED_COUNT))
        .select(*map(column, by), RULE_NAME, "row_count", FAILED_COUNT)
    )


def quality_metrics(
    rows: DataFrame, rules: Sequence[Rule], ignore: Sequence[str] = ()
) -> DataFrame:
    """Count failures per rule and duplicate rows in a single scan of ``rows``.

    Each row, including duplicates, counts towards every rule it fails. The duplicate count is total
    rows minus distinct rows, including invalid ones. Columns in ``ignore`` are not compared.
    """
    failure_conditions = {
        rule.name: rule.fails for rule in get_applicable_rules(rules, rows)
    }
    return _build_metric_rows(
        _count_per_distinct_row(rows, failure_conditions, ignore),
        list(failure_conditions),
    )


def compute_metrics_from_split(
    rows: DataFrame,
    clean_df: DataFrame,
    quarantine_df: DataFrame,
    rule_names: Sequence[str],
    ignore: Sequence[str] = (),
    weight_col: str | None = None,
) -> DataFrame:
    """Derive the ``quality_metrics`` of ``rows`` from the stored clean and quarantine outputs.

    The duplicate count is total rows minus clean rows minus distinct quarantined rows, so only
    ``quarantine_df`` is shuffled and no columns are read from the other two inputs. If row counts
    are already available, pass them as ``rows`` and set ``weight_col`` to the count column.
    """
    failure_conditions = {
        name: F.array_contains(failed_rule_names(), name) for name in rule_names
    }
    quarantine_counts = _count_per_distinct_row(
        quarantine_df, failure_conditions, [*ignore, FAILURE_REASON_COL]
    )
    partial_counts = union_layers(
        given=rows.select(
            (F.col(weight_col) if weight_col else F.lit(1)).alias("_surplus")
        ),
        clean=clean_df.select(F.lit(-1).alias("_surplus")),
        failing=quarantine_counts.withColumn("_surplus", F.lit(-1)),
    )
    return _build_metric_rows(partial_counts, rule_names)


def compute_incremental_metrics(
    batch_df: DataFrame,
    new_df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return deltas that sum to a batch's contribution to ``quality_metrics``, grouped by ``by``.

    ``new_df`` holds the distinct rows not seen before. Every row in ``batch_df`` is first counted
    as a duplicate, and the new rows are then subtracted.
    """
    all_rows_rule = Rule(DUPLICATES_REMOVED, F.lit(True), [], null_fails=True)
    new_row_deltas = count_rule_failures(new_df, [all_rows_rule], by).withColumn(
        FAILED_COUNT, -F.col(FAILED_COUNT)
    )
    return (
        count_rule_failures(batch_df, [*rules, all_rows_rule], by)
        .unionByName(new_row_deltas)
        .drop("row_count")
    )


def compute_rule_overlap(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For each ordered pair of rules, count rows that fail the first, fail only that rule, and fail both."""
    rules = get_applicable_rules(rules, rows)
    if len(rules) < 2:
        raise ValueError("overlap needs at least two applicable rules")
    flags = {rule.name: F.col(f"fails_{index}") for index, rule in enumerate(rules)}
    pairs = list(permutations(flags, 2))

    def count_overlap(name: str, other_name: str) -> Column:
        fails_any_other = any_of(flag for key, flag in flags.items() if key != name)
        return F.struct(
            F.lit(name).alias(RULE_NAME),
            F.lit(other_name).alias("other_rule_name"),
            F.count_if(flags[name]).alias("failed_rows"),
            F.count_if(flags[name] & ~fails_any_other).alias("failed_alone"),
            F.count_if(flags[name] & flags[other_name]).alias("failed_both"),
        )

    return (
        rows.select(
            *(rule.fails.alias(f"fails_{index}") for index, rule in enumerate(rules))
        )
        .agg(F.array(*(count_overlap(*pair) for pair in pairs)).alias("pairs"))
        .select(F.inline("pairs"))
    )


def failure_spikes(
    daily_counts: DataFrame,
    date_col: str,
    baseline_days: int = 28,
    factor: int = 3,
    min_failures: int = 5,
) -> DataFrame:
    """Flag days on which a rule's failure rate exceeds ``factor`` times its trailing baseline rate.

    ``daily_counts`` is the output of ``count_rule_failures`` grouped by ``date_col``, so each window
    holds one row per calendar day.
    """
    baseline_window = (
        Window.partitionBy(RULE_NAME)
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-baseline_days, -1)
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        # Rates are compared by cross-multiplying, and products of row counts can overflow 64 bits.
        return F.col(left).cast("decimal(18,0)") * F.col(right).cast("decimal(18,0)")

    return daily_counts.withColumns(
        {
            "baseline_rows": F.coalesce(
                F.sum("row_count").over(baseline_window), F.lit(0)
            ),
            "baseline_failed": F.coalesce(
                F.sum(FAILED_COUNT).over(baseline_window), F.lit(0)
            ),
        }
    ).withColumn(
        "is_spike",
        (F.col(FAILED_COUNT) >= min_failures)
        & (
            multiply_as_decimal(FAILED_COUNT, "baseline_rows")
            > multiply_as_decimal("baseline_failed", "row_count") * factor
        ),
    )


def build_scorecard(
    rows: DataFrame, rules: Mapping[str, Rule], grains: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return failure counts and the pass rate for every group at each grain.

    ``rules`` maps output column names to rules; ``grains`` maps a grain's name to its columns.
    """
    dimensions = list(
        dict.fromkeys(name for names in grains.values() for name in names)
    )
    measures = {
        "row_count": F.count("*"),
        **{name: F.count_if(rule.fails) for name, rule in rules.items()},
        "valid_rows": F.count_if(~fails_any_rule(rows, list(rules.values()))),
    }
    # Roll up from the finest grain so that input rows are not replicated per grouping set.
    finest_grain_df = rows.groupBy(*dimensions).agg(
        *(value.alias(name) for name, value in measures.items())
    )
    return (
        finest_grain_df.groupingSets(
            [list(names) for names in grains.values()], *dimensions
        )
        .agg(
            get_grain_name(grains, dimensions).alias("grain"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select("grain", *dimensions, *measures)
        .withColumn("pass_rate", F.col("valid_rows") / F.col("row_count"))
    )


def get_grain_name(
    grains: Mapping[str, Sequence[str]], dimensions: Sequence[str]
) -> Column:
    """Return the name of each row's grouping set. Use inside an aggregation over grouping sets."""

    def compute_grouping_id(names: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, name in enumerate(reversed(dimensions))
            if name not in names
        )

    return F.coalesce(
        *(
            F.when(F.grouping_id() == compute_grouping_id(names), grain)
            for grain, names in grains.items()
        )
    )


def _count_per_distinct_row(
    rows: DataFrame, failure_conditions: Mapping[str, Column], ignore: Sequence[str]
) -> DataFrame:
    """Return the duplicate count and per-rule failure counts for each distinct row."""
    flags = {
        f"_failed_{index}": condition
        for index, condition in enumerate(failure_conditions.values())
    }
    return (
        rows.select("*", *(condition.alias(name) for name, condition in flags.items()))
        .groupBy(*get_dedup_columns(rows, ignore))
        .agg(
            (F.count("*") - 1).alias("_surplus"),
            *(F.count_if(name).alias(name) for name in flags),
        )
        .select("_surplus", *flags)
    )


def _build_metric_rows(
    partial_counts: DataFrame, rule_names: Sequence[str]
) -> DataFrame:
    if DUPLICATES_REMOVED in rule_names:
        raise ValueError(
            f"the name {DUPLICATES_REMOVED} is taken by the count of copies"
        )
    metric_cols = {name: f"_failed_{index}" for index, name in enumerate(rule_names)}
    metric_cols[DUPLICATES_REMOVED] = "_surplus"
    return partial_counts.agg(
        *(total(col_name).alias(col_name) for col_name in metric_cols.values())
    ).select(
        explode_records(
            {RULE_NAME: name, FAILED_COUNT: F.col(col_name)}
            for name, col_name in metric_cols.items()
        )
    )
