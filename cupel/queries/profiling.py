"""Data profiling queries: exact column statistics, approximate sketches and outlier detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.models.anomaly import AnomalyModel
from cupel.operators import profiling, sketches
from cupel.operators.corrections import suggest_corrections
from cupel.operators.outliers import compute_outlier_bounds
from cupel.operators.suggestions import suggest_rules, evaluate_suggestions
from cupel.queries import shop, sql
from cupel.transactions import (
    AMOUNT_COL,
    CATEGORY_COL,
    CUSTOMER_COL,
    DATE_COL,
    ID_COL,
    KNOWN_VALUES,
    PAYMENT_COL,
    RATING_COL,
    RECORD,
    REVIEW_COL,
    format_checks,
    load_month,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, blank and distinct counts and value ranges for each bronze record column."""
    return profiling.profile_columns(shop.bronze(spark, data_dir), RECORD)


_TEXT_STATS_SQL = (
    "count(*) FILTER (trim(v, ' ') = ''), max(length(v))::INTEGER, NULL, NULL"
)
_RANGE_STATS_SQL = "NULL, NULL, min(v)::VARCHAR, max(v)::VARCHAR"
_PROFILES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}', count(*), count(*) - count(v), count(DISTINCT v),
           {_RANGE_STATS_SQL if name in (AMOUNT_COL, DATE_COL, RATING_COL) else _TEXT_STATS_SQL}
    FROM (SELECT {name} AS v FROM bronze_transactions)
    """ for name in RECORD)
COLUMN_PROFILE_SQL = f"""
    SELECT * FROM ({_PROFILES_SQL}) profiles(
        column_name, row_count, null_count, distinct_count, blank_count, max_length, min_value,
        max_value
    )
"""


def convention_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that fail the feed's format checks, whether or not their rows pass validation."""
    return profiling.find_nonconforming_values(
        shop.bronze(spark, data_dir), format_checks()
    )


_FORMAT_PATTERNS = {
    ID_COL: r"TXN-\d{5,}-[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}",
    CUSTOMER_COL: r"CUST-\d{4,}",
    RATING_COL: "[1-5]",
    CATEGORY_COL: "Gadgets|Kitchen|Clothing|Skincare|Outdoors|Toys|Stationery|Furniture",
    PAYMENT_COL: "Credit|Debit|Mobile|Invoice|Voucher",
}
INVALID_VALUES_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {name}::VARCHAR AS offending_value, count(*) AS row_count
    FROM bronze_transactions WHERE NOT regexp_full_match({name}::VARCHAR, '{pattern}') GROUP BY 2
    """ for name, pattern in _FORMAT_PATTERNS.items())


def value_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest known value for each unknown category and payment method."""
    return suggest_corrections(shop.bronze(spark, data_dir), KNOWN_VALUES)


_KNOWN_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, unnest(string_split('{_FORMAT_PATTERNS[name]}', '|')) AS choice"
    for name in KNOWN_VALUES
)
CORRECTIONS_SQL = f"""
    SELECT column_name, offending_value, row_count,
           CASE WHEN count(*) = 1 AND min(edits) <= 2 THEN min(choice) END AS suggested_value
    FROM (
        -- Known values are ASCII, so any other character is one mismatch, whatever its bytes.
        SELECT *, levenshtein(
            regexp_replace(lower(trim(offending_value, ' ')), '[^ -~]', '?', 'g'), lower(choice)
        ) AS edits
        FROM ({INVALID_VALUES_SQL}) JOIN ({_KNOWN_VALUES_SQL}) USING (column_name)
        QUALIFY edits = min(edits) OVER (PARTITION BY column_name, offending_value)
    )
    GROUP BY 1, 2, 3
"""


def value_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month distribution drift for categories, payment methods and ratings."""
    bronze_df = shop.bronze(spark, data_dir).withColumn("load_month", load_month())
    return profiling.compute_distribution_drift(
        bronze_df, "load_month", [CATEGORY_COL, PAYMENT_COL, RATING_COL]
    )


_DISTRIBUTIONS_SQL = " UNION ALL ".join(f"""
    SELECT {sql.LOAD_MONTH} AS month, '{name}' AS column_name, {name}::VARCHAR AS value,
           count(*) AS n
    FROM bronze_transactions GROUP BY ALL
    """ for name in (CATEGORY_COL, PAYMENT_COL, RATING_COL))
DISTRIBUTION_DRIFT_SQL = f"""
    WITH shares AS (
        SELECT *, n / sum(n) OVER (PARTITION BY month, column_name) AS share FROM ({_DISTRIBUTIONS_SQL})
    ),
    pairs AS (
        SELECT month AS load_month, lag(month) OVER (ORDER BY month) AS previous_month
        FROM (SELECT DISTINCT month FROM shares) QUALIFY previous_month IS NOT NULL
    ),
    changes AS (
        SELECT load_month, column_name, previous_month, value,
               coalesce(sum(share) FILTER (month = load_month), 0) AS later,
               coalesce(sum(share) FILTER (month = previous_month), 0) AS earlier
        FROM pairs JOIN shares ON month IN (load_month, previous_month) GROUP BY ALL
    )
    SELECT load_month, column_name, previous_month, sum(abs(later - earlier)) / 2 AS drift,
           count(*) FILTER (earlier = 0) AS new_values
    FROM changes GROUP BY ALL
"""


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer rules from earlier valid rows and count the later valid rows each would reject."""
    valid_df = shop.read_valid_rows(spark, data_dir)
    is_training_row = shop.loaded_before(shop.HALF_YEAR_START)
    return evaluate_suggestions(
        suggest_rules(valid_df.filter(is_training_row), RECORD),
        valid_df.filter(~is_training_row),
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ids, customers, reviews and records, per load month and overall."""
    measures = {
        "distinct_ids": ID_COL,
        "distinct_customers": CUSTOMER_COL,
        "distinct_reviews": REVIEW_COL,
        "distinct_records": RECORD,
    }
    bronze_df = shop.bronze(spark, data_dir).withColumn("load_month", load_month())
    return sketches.estimate_distinct_counts(bronze_df, "load_month", measures)


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day and over a rolling 28-day window."""
    window_days = {"customers_day": 1, "customers_28_days": 28}
    return sketches.estimate_rolling_distinct_counts(
        shop.read_valid_rows(spark, data_dir), DATE_COL, CUSTOMER_COL, window_days
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of valid transaction amounts per category."""
    quantiles = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    return sketches.estimate_quantiles(
        shop.read_valid_rows(spark, data_dir), CATEGORY_COL, AMOUNT_COL, quantiles
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values above 0.2% frequency, such as placeholder ids, shared accounts or canned reviews."""
    return sketches.find_frequent_values(
        shop.bronze(spark, data_dir), [ID_COL, CUSTOMER_COL, REVIEW_COL], 0.002
    )


def amount_outlier_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier bounds for amounts per category and report the clean rows outside them."""
    return compute_outlier_bounds(shop.clean(spark, data_dir), CATEGORY_COL, AMOUNT_COL)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clean transactions by anomaly score, each with its top contributing feature."""
    silver_df = shop.clean(spark, data_dir)
    return AnomalyModel.train(silver_df).rank(silver_df)
