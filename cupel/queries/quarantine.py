"""Queries that analyze and reprocess quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.quarantine import (
    PURCHASE_KEY_COLUMNS,
    compute_backlog,
    find_missing_id_candidates,
    get_resend_status,
    sample_for_review,
    get_top_quarantined_customers,
)
from cupel.operators.validation import filter_invalid_rows
from cupel.plans.policy import Policy
from cupel.plans.repair import reprocess_quarantine
from cupel.plans.silver import promote
from cupel.queries import shop, sql
from cupel.transactions import DATE_COL, field_rules, load_day


def quarantine_release_matured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantine and return rows that were future-dated at load time but are now valid."""
    lake = shop.create_scratch_lake(spark)
    bronze_df = shop.bronze(spark, data_dir)
    load_time_policy = Policy(rules=lambda _: field_rules(today=load_day()))
    promote(lake, shop.clock(spark), load_time_policy, bronze_df)
    released_df = reprocess_quarantine(lake, shop.clock(spark))
    return released_df.select(
        *bronze_df.columns, F.datediff(DATE_COL, load_day()).alias("days_held")
    )


RELEASED_ROWS_SQL = f"""
    SELECT *, (transaction_date - {sql.LOAD_DAY})::INTEGER AS days_held
    FROM {sql.SILVER} WHERE days_held > 0
"""


def quarantine_resolved_by_resend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined id with its first valid resend time, if any, and its days open."""
    return get_resend_status(shop.bronze(spark, data_dir), shop.rules(), shop.TODAY)


RESEND_STATUS_SQL = f"""
    WITH held AS (
        SELECT transaction_id, count(*) AS quarantined_rows,
               min(_bronze_insert_ts) AS first_quarantined_ts
        FROM bronze_transactions WHERE transaction_id IS NOT NULL AND NOT {sql.IS_VALID} GROUP BY 1
    ),
    resolved AS (
        SELECT held.*, min(_bronze_insert_ts) FILTER (_bronze_insert_ts > first_quarantined_ts)
                       AS resolved_ts
        FROM held LEFT JOIN {sql.SILVER} USING (transaction_id) GROUP BY ALL
    )
    SELECT *, (coalesce(resolved_ts::DATE, DATE '2025-12-31') - first_quarantined_ts::DATE)::INTEGER
              AS days_open
    FROM resolved
"""


def quarantine_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids newly quarantined, resolved by a resend and still open on each day."""
    return compute_backlog(quarantine_resolved_by_resend(spark, data_dir))


BACKLOG_SQL = f"""
    WITH status AS (
        SELECT first_quarantined_ts::DATE AS opened, resolved_ts::DATE AS resolved
        FROM ({RESEND_STATUS_SQL})
    )
    SELECT load_day, count(*) FILTER (opened = load_day) AS opened_ids,
           count(*) FILTER (resolved = load_day) AS resolved_ids,
           count(*) FILTER (resolved IS NULL OR resolved > load_day) AS open_ids
    FROM (SELECT DISTINCT unnest([opened, resolved]) AS load_day FROM status)
    JOIN status ON opened <= load_day GROUP BY 1
"""


def missing_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match purchases with null ids to valid rows to separate lost from already counted revenue."""
    return find_missing_id_candidates(shop.bronze(spark, data_dir), shop.rules())


RECOVERED_IDS_SQL = f"""
    SELECT {", ".join(PURCHASE_KEY_COLUMNS)}, count(*) FILTER (transaction_id IS NULL) AS rows_without_id,
           count(DISTINCT transaction_id) FILTER ({sql.IS_VALID}) AS candidate_ids,
           CASE WHEN candidate_ids = 1 THEN max(transaction_id) END AS recovered_id
    FROM bronze_transactions GROUP BY {", ".join(PURCHASE_KEY_COLUMNS)} HAVING rows_without_id > 0
"""


def top_quarantined_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customers by quarantined row count."""
    return get_top_quarantined_customers(
        shop.bronze(spark, data_dir), shop.rules(), size=100
    )


TOP_CUSTOMERS_SQL = f"""
    SELECT customer_id,
           (row_number() OVER (ORDER BY quarantined_rows DESC, customer_id))::INTEGER
               AS customer_rank,
           row_count, quarantined_rows, coalesce(held, 0)::DECIMAL(20, 2) AS held_amount
    FROM (
        SELECT customer_id, count(*) AS row_count,
               count(*) FILTER (NOT {sql.IS_VALID}) AS quarantined_rows,
               sum(transaction_amount) FILTER (NOT {sql.IS_VALID} AND transaction_amount > 0) AS held
        FROM bronze_transactions WHERE customer_id IS NOT NULL GROUP BY 1
    )
    WHERE quarantined_rows > 0 QUALIFY customer_rank <= 100
"""


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible sample of 20 quarantined rows per failure reason for manual review."""
    return sample_for_review(
        filter_invalid_rows(shop.bronze(spark, data_dir), shop.rules()),
        size=20,
        seed=42,
    )
