"""Queries that replay tables through the streaming jobs in batches, restarting between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.validation import union_layers
from cupel.plans.summary import union_reports
from cupel.queries import shop, sql
from cupel.queries.monitoring import DAILY_FAILURES_SQL
from cupel.sources.csv_lines import LITERAL_LINE_RULES
from cupel.streaming.ingest import start_all_stages, start_ingest
from cupel.streaming.replay import replay_files, replay_loads
from cupel.streaming.reports import start_daily_metrics, start_daily_revenue
from cupel.streaming.validation import start_deduplication, start_routing
from cupel.transactions import RECORD_SCHEMA, SILVER_TS_COL


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all delivered files into bronze and return it. Files with a malformed line are skipped."""
    lake = shop.create_scratch_lake(spark)
    start_job = partial(start_ingest, lake, lines=LITERAL_LINE_RULES)
    replay_files(shop.landing_lines(spark, data_dir), RECORD_SCHEMA, start_job)
    return lake.bronze.read()


LOADED_FILES_SQL = f"""
    SELECT folder, file_name, {sql.RECORD_COLUMNS}
    FROM {sql.select_well_formed_lines("folder, file_name", sql.LITERAL_PARSED_LINES)}
"""


def stream_csv_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all delivered files through every stage in one stream and return the counts and reports."""
    lake = shop.create_scratch_lake(spark)
    policy = shop.build_word_list_policy(spark, data_dir)
    start_job = partial(start_all_stages, lake, policy=policy, today=shop.TODAY)
    replay_files(shop.landing_lines(spark, data_dir), RECORD_SCHEMA, start_job)
    return union_reports(lake)


_LOADED_FILES = f"(SELECT folder, file_name, {sql.RECORD_COLUMNS} FROM {sql.select_well_formed_lines('folder, file_name')})"
STREAMED_REPORTS_SQL = f"""
    WITH labelled AS MATERIALIZED {sql.with_word_list_labels(_LOADED_FILES)},
    silver AS (SELECT DISTINCT * FROM labelled WHERE {sql.failure_reason_expr(sql.ALL_RULES)} IS NULL)
    SELECT 'dq_metrics' AS report, rule_name AS item, NULL::DATE AS transaction_date,
           failed_record_count AS record_count, NULL::DECIMAL(20, 2) AS total_revenue
    FROM ({sql.rule_metrics("labelled", sql.ALL_RULES)})
    UNION ALL
    SELECT 'quarantine_metrics', dq_failure_reason, NULL, quarantined_record_count, NULL
    FROM ({sql.reason_counts("labelled")})
    UNION ALL
    SELECT 'daily_revenue', NULL, transaction_date, transaction_count, total_revenue
    FROM ({sql.daily_revenue("silver")})
    UNION ALL SELECT 'silver', NULL, NULL, count(*), NULL FROM silver
"""


def stream_validate_and_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and route all of bronze as a stream, then return silver and quarantine."""
    lake = shop.create_scratch_lake(spark)
    policy = shop.build_word_list_policy(spark, data_dir)
    start_job = partial(start_routing, lake, policy=policy, today=shop.TODAY)
    replay_loads(shop.bronze(spark, data_dir), start_job)
    silver_df = lake.silver.read().drop(SILVER_TS_COL)
    return union_layers(silver=silver_df, quarantine=lake.quarantine.read())


ROUTED_ROWS_SQL = sql.union_valid_and_invalid(
    sql.with_word_list_labels("bronze_transactions"),
    f"{sql.BRONZE_COLUMNS}, customer_review_sentiment",
    sql.ALL_RULES,
    clean_name="silver",
)


def stream_dedup_across_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream across loads and return the first occurrence of each valid record."""
    output_table = shop.create_scratch_lake(spark).table("unique_records")
    start_job = partial(start_deduplication, output_table, rules=shop.rules())
    replay_loads(shop.bronze(spark, data_dir), start_job)
    return output_table.read()


UNIQUE_RECORDS_SQL = f"SELECT DISTINCT {sql.RECORD_COLUMNS} FROM bronze_transactions WHERE {sql.IS_VALID}"


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue after the last batch, counting late-arriving rows by transaction date."""
    revenue_table = shop.create_scratch_lake(spark).daily_revenue
    start_job = partial(start_daily_revenue, revenue_table, rules=shop.rules())
    replay_loads(shop.bronze(spark, data_dir), start_job)
    return revenue_table.read()


def stream_dq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule failure and duplicate counts per load day after the last batch."""
    metrics_table = shop.create_scratch_lake(spark).table("daily_dq_metrics")
    start_job = partial(start_daily_metrics, metrics_table, rules=shop.rules())
    replay_loads(shop.bronze(spark, data_dir), start_job)
    return metrics_table.read()


DAILY_METRICS_SQL = f"""
    SELECT load_day, rule_name, failed_record_count FROM ({DAILY_FAILURES_SQL})
    UNION ALL
    SELECT {sql.LOAD_DAY}, 'duplicate_rows_removed', count(*) - count(DISTINCT ({sql.BRONZE_COLUMNS}))
    FROM bronze_transactions GROUP BY 1
"""
