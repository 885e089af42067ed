"""Queries that update tables incrementally as loads arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.incremental import (
    merge_new_records,
    refresh_daily_revenue,
    upsert_latest,
)
from cupel.plans.run import run_increment
from cupel.plans.summary import RunLog, compute_increment_totals
from cupel.queries import shop, sql


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging three successive bronze snapshots, the last one twice."""
    lake = shop.create_scratch_lake(spark)
    bronze_df = shop.bronze(spark, data_dir)
    earlier_snapshots = [
        bronze_df.filter(shop.loaded_before(cutoff))
        for cutoff in (shop.YEAR_START, shop.MONTH_START)
    ]
    for snapshot_df in (*earlier_snapshots, bronze_df, bronze_df):
        merge_new_records(lake, shop.clock(spark), bronze=snapshot_df)
    return lake.silver.read().select(bronze_df.columns)


FIRST_ARRIVALS_SQL = f"""
    SELECT {sql.RECORD_COLUMNS}, min(_bronze_insert_ts) AS _bronze_insert_ts
    FROM bronze_transactions WHERE {sql.IS_VALID} GROUP BY {sql.RECORD_COLUMNS}
"""


def incremental_run_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table totals after each of four incremental runs, the last with no new loads."""
    lake = shop.create_scratch_lake(spark)
    bronze_df = shop.bronze(spark, data_dir)
    run_log = RunLog(spark)
    is_first = shop.loaded_before(shop.YEAR_START)
    is_last = ~shop.loaded_before(shop.MONTH_START)
    increments = [
        [bronze_df.filter(in_increment)]
        for in_increment in (is_first, ~is_first & ~is_last, is_last)
    ]
    for run_no, batches in enumerate([*increments, []], start=1):
        run = run_increment(lake, f"run {run_no}", batches, shop.clock(spark))
        run_log.add(compute_increment_totals(lake, run.clock))
    return run_log.table()


TOTALS_PER_INCREMENT_SQL = f"""
    WITH dealt AS (
        SELECT *, 1 + (_bronze_insert_ts >= TIMESTAMP '2025-01-01')::INTEGER
                    + (_bronze_insert_ts >= TIMESTAMP '2025-12-01')::INTEGER AS run,
               row_number() OVER (PARTITION BY {sql.BRONZE_COLUMNS}) > 1 AS is_copy,
               row_number() OVER (PARTITION BY {sql.RECORD_COLUMNS} ORDER BY _bronze_insert_ts) = 1
                   AND {sql.IS_VALID} AS is_silver
        FROM bronze_transactions
    )
    SELECT run_no, count(run) FILTER ({sql.INVALID_ID}) AS id_failures,
           count(run) FILTER ({sql.INVALID_AMOUNT}) AS amount_failures,
           count(run) FILTER ({sql.INVALID_DATE}) AS date_failures,
           count(run) FILTER (is_copy) AS duplicate_rows_removed,
           count(run) FILTER (is_silver) AS silver_rows,
           count(run) FILTER (is_silver AND run = run_no) AS stamped_rows,
           count(run) FILTER (NOT {sql.IS_VALID}) AS quarantined_rows,
           coalesce(sum(transaction_amount) FILTER (is_silver), 0)::DECIMAL(20, 2) AS total_revenue
    FROM unnest([1, 2, 3, 4]) runs(run_no) LEFT JOIN dealt ON run <= run_no GROUP BY 1
"""


def silver_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per transaction id after upserting three increments out of order."""
    table = shop.create_scratch_lake(spark).table("current_transactions")
    bronze_df = shop.bronze(spark, data_dir)
    rules = shop.rules()
    is_first = shop.loaded_before(shop.YEAR_START)
    is_last = ~shop.loaded_before(shop.MONTH_START)
    for in_increment in (is_first, is_last, ~is_first & ~is_last):
        upsert_latest(table, bronze_df.filter(in_increment), rules)
    return table.read()


LATEST_VERSIONS_SQL = f"""
    SELECT * FROM bronze_transactions WHERE {sql.IS_VALID}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY _bronze_insert_ts DESC, {sql.RECORD_ORDER_DESC}
    ) = 1
"""


def gold_late_row_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily revenue rows that are added or restated by the last month's loads."""
    revenue_table = shop.create_scratch_lake(spark).daily_revenue
    bronze_df = shop.bronze(spark, data_dir)
    refresh_daily_revenue(
        revenue_table,
        bronze_df.filter(shop.loaded_before(shop.MONTH_START)),
        shop.rules(),
    )
    return refresh_daily_revenue(revenue_table, bronze_df, shop.rules())


RESTATED_DAYS_SQL = f"""
    SELECT transaction_date,
           CASE WHEN bool_or(is_earlier) THEN 'restated' ELSE 'added' END AS change_kind,
           (sum(transaction_amount) FILTER (is_earlier))::DECIMAL(20, 2) AS previous_revenue,
           nullif(count(*) FILTER (is_earlier), 0) AS previous_count,
           sum(transaction_amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS transaction_count
    FROM (SELECT *, _bronze_insert_ts < TIMESTAMP '2025-12-01' AS is_earlier FROM {sql.SILVER})
    GROUP BY 1 HAVING NOT bool_and(is_earlier)
"""
