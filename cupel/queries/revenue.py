"""Revenue queries over valid, deduplicated transactions, computed directly from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import revenue
from cupel.queries import shop, sql
from cupel.sentiment.scorer import with_sentiment
from cupel.transactions import semantic_rule


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue in a single query plan, without sentiment scoring or table writes."""
    return revenue.daily_revenue(shop.clean(spark, data_dir))


DAILY_REVENUE_SQL = sql.daily_revenue(sql.SILVER)


def revenue_trend_and_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with rolling 7-day and year-to-date totals and preceding date gaps."""
    return revenue.compute_revenue_trend(daily_revenue(spark, data_dir))


REVENUE_TREND_SQL = f"""
    SELECT transaction_date, total_revenue,
           (sum(total_revenue) OVER (ORDER BY transaction_date RANGE INTERVAL 6 DAY PRECEDING))
               ::DECIMAL(20, 2) AS revenue_7_days,
           (sum(total_revenue) OVER (PARTITION BY year(transaction_date) ORDER BY transaction_date))
               ::DECIMAL(20, 2) AS revenue_year_to_date,
           (transaction_date - lag(transaction_date) OVER (ORDER BY transaction_date) - 1)::INTEGER
               AS missing_days_before
    FROM ({DAILY_REVENUE_SQL}) WHERE transaction_date IS NOT NULL
"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by month, category and payment method. Subtotals match daily revenue."""
    return revenue.compute_revenue_rollup(shop.clean(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
    SELECT CASE grouping(revenue_month, product_category, payment_method)
               WHEN 0 THEN 'payment' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'total'
           END AS grain,
           revenue_month, product_category, payment_method,
           sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS transaction_count,
           count(DISTINCT customer_id) AS customer_count
    FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS revenue_month FROM {sql.SILVER})
    GROUP BY ROLLUP (revenue_month, product_category, payment_method) HAVING count(*) > 0
"""


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue overstated by reloaded records and ids differing in case or padding."""
    return revenue.compute_revenue_overstatement(shop.clean(spark, data_dir))


OVERSTATEMENT_SQL = f"""
    SELECT transaction_date, sum(transaction_amount * n)::DECIMAL(20, 2) AS reported_revenue,
           sum(n)::BIGINT AS reported_count,
           sum(transaction_amount)::DECIMAL(20, 2) AS unique_revenue, count(*) AS unique_count,
           sum(transaction_amount * (n - 1))::DECIMAL(20, 2) AS overstated_revenue
    FROM (
        SELECT * EXCLUDE (transaction_id, _bronze_insert_ts), count(*) AS n, translate(
            trim(transaction_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        )
        FROM {sql.SILVER} GROUP BY ALL
    )
    GROUP BY 1
"""


def semantic_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue with and without the sentiment rule."""
    labelled_df = with_sentiment(
        shop.clean(spark, data_dir), shop.build_word_list_scorer(spark, data_dir)
    )
    return revenue.compute_rule_impact(labelled_df, semantic_rule())


RULE_IMPACT_SQL = f"""
    SELECT transaction_date, sum(transaction_amount)::DECIMAL(20, 2) AS revenue_without_rule,
           count(*) FILTER ({sql.RATING_MISMATCH}) AS mismatch_count,
           coalesce(sum(transaction_amount) FILTER (NOT {sql.RATING_MISMATCH}), 0)::DECIMAL(20, 2)
               AS revenue_with_rule
    FROM {sql.with_word_list_labels(sql.SILVER)} GROUP BY 1
"""
