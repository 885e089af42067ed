"""Queries that monitor data quality rule failures by segment and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import metrics
from cupel.queries import shop, sql
from cupel.transactions import CATEGORY_COL, PAYMENT_COL, load_day, transaction_rules


def rule_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per load day and rule, flagging spikes against a trailing 28-day baseline."""
    bronze_df = shop.bronze(spark, data_dir).withColumn("load_day", load_day())
    daily_failures_df = metrics.count_rule_failures(
        bronze_df, shop.rules(), by=["load_day"]
    )
    return metrics.failure_spikes(daily_failures_df, "load_day")


DAILY_FAILURES_SQL = " UNION ALL ".join(f"""
    SELECT {sql.LOAD_DAY} AS load_day, '{name}' AS rule_name, count(*) AS row_count,
           count(*) FILTER ({failure_condition}) AS failed_record_count
    FROM bronze_transactions GROUP BY 1
    """ for name, failure_condition in sql.FIELD_RULES.items())
FAILURE_SPIKES_SQL = f"""
    SELECT *, coalesce(sum(row_count) OVER w, 0)::BIGINT AS baseline_rows,
           coalesce(sum(failed_record_count) OVER w, 0)::BIGINT AS baseline_failed,
           baseline_rows > 0 AND failed_record_count >= 5
               AND failed_record_count * baseline_rows > 3 * baseline_failed * row_count AS is_spike
    FROM ({DAILY_FAILURES_SQL})
    WINDOW w AS (
        PARTITION BY rule_name ORDER BY load_day
        RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
"""


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled transactions that fail each pair of rules, and those that fail only one rule."""
    return metrics.compute_rule_overlap(
        shop.labelled(spark, data_dir), transaction_rules(shop.TODAY)
    )


RULE_OVERLAP_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS rule_name, '{other_name}' AS other_rule_name, count(*) AS failed_rows,
           count(*) FILTER ({sql.failure_reason_expr(sql.ALL_RULES)} = '{name}') AS failed_alone,
           count(*) FILTER ({other_failure_condition}) AS failed_both
    FROM labelled_transactions WHERE {failure_condition}
    """
    for name, failure_condition in sql.ALL_RULES.items()
    for other_name, other_failure_condition in sql.ALL_RULES.items()
    if other_name != name
)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure counts and pass rate by category and payment method, with subtotals."""
    rules_by_alias = dict(
        zip(("id_failures", "amount_failures", "date_failures"), shop.rules())
    )
    grouping_sets = {
        "both": [CATEGORY_COL, PAYMENT_COL],
        "category": [CATEGORY_COL],
        "payment": [PAYMENT_COL],
        "total": [],
    }
    return metrics.build_scorecard(
        shop.bronze(spark, data_dir), rules_by_alias, grouping_sets
    )


SCORECARD_SQL = f"""
    SELECT ['both', 'category', 'payment', 'total'][grouping(product_category, payment_method) + 1]
               AS grain,
           product_category, payment_method, count(*) AS row_count,
           count(*) FILTER ({sql.INVALID_ID}) AS id_failures,
           count(*) FILTER ({sql.INVALID_AMOUNT}) AS amount_failures,
           count(*) FILTER ({sql.INVALID_DATE}) AS date_failures,
           count(*) FILTER ({sql.IS_VALID}) AS valid_rows, valid_rows / row_count AS pass_rate
    FROM bronze_transactions GROUP BY CUBE (product_category, payment_method) HAVING count(*) > 0
"""
