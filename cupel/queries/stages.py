"""Queries that run the silver and gold stages, individually and in end-to-end pipeline runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.metrics import quality_metrics
from cupel.plans.bronze import read_bronze_or_empty, ingest_all
from cupel.plans.gold import GoldOutputs, build_gold
from cupel.plans.lake import Lake
from cupel.plans.run import AlreadyLoadedError, resume, run_stages
from cupel.plans.silver import SilverRun, overwrite_metrics, promote
from cupel.plans.summary import RunLog, compute_layer_totals, summarize
from cupel.queries import shop, sql
from cupel.queries.ingestion import write_delivery_folders
from cupel.sentiment.scorer import with_sentiment
from cupel.sources.csv_lines import LITERAL_LINE_RULES
from cupel.transactions import SENTIMENT_COL, transaction_rules

_LABELLED_BRONZE = sql.with_word_list_labels("bronze_transactions")


def silver_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all of bronze without a sentiment model and return the silver table."""
    bronze_df = shop.bronze(spark, data_dir)
    return promote(
        shop.create_scratch_lake(spark), shop.clock(spark), bronze=bronze_df
    ).silver


SILVER_ROWS_SQL = (
    f"SELECT *, NULL::VARCHAR AS customer_review_sentiment FROM {sql.SILVER}"
)


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all of bronze with word-list sentiment and return the quarantine table."""
    policy = shop.build_word_list_policy(spark, data_dir)
    bronze_df = shop.bronze(spark, data_dir)
    return promote(
        shop.create_scratch_lake(spark), shop.clock(spark), policy, bronze_df
    ).quarantine


QUARANTINED_ROWS_SQL = f"""
    SELECT {sql.BRONZE_COLUMNS}, customer_review_sentiment, {sql.failure_reason_expr(sql.ALL_RULES)} AS dq_failure_reason
    FROM {_LABELLED_BRONZE} WHERE dq_failure_reason IS NOT NULL
"""


def silver_dq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return bronze's data quality metrics: failures per rule and duplicate count."""
    labelled_df = with_sentiment(
        shop.bronze(spark, data_dir), shop.build_word_list_scorer(spark, data_dir)
    )
    # The label derives from the review. Ignoring it in the duplicate check means only five-star rows are scored.
    metrics_df = quality_metrics(
        labelled_df, transaction_rules(shop.TODAY), ignore=[SENTIMENT_COL]
    )
    return overwrite_metrics(
        shop.create_scratch_lake(spark), metrics_df, shop.clock(spark)
    )


RULE_METRICS_SQL = sql.rule_metrics(_LABELLED_BRONZE, sql.ALL_RULES)


def layer_overwrite_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after a run on the full feed is overwritten by one on the feed without reviews."""
    lake = shop.create_scratch_lake(spark)
    promote(lake, shop.clock(spark), bronze=shop.bronze(spark, data_dir))
    return promote(
        lake, shop.clock(spark), bronze=shop.read_core_transactions(spark, data_dir)
    ).silver


CLEAN_CORE_ROWS_SQL = f"SELECT DISTINCT * FROM core_transactions WHERE {sql.IS_VALID}"


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver with word-list sentiment, then gold, and return the daily revenue table."""
    return _run_silver_and_gold(spark, data_dir).daily_revenue


REVENUE_WITH_SENTIMENT_SQL = sql.daily_revenue(
    f"(SELECT * FROM {sql.with_word_list_labels(sql.SILVER)} WHERE NOT {sql.RATING_MISMATCH})"
)


def gold_quarantine_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table of quarantined row counts per combination of failure reasons."""
    return _run_silver_and_gold(spark, data_dir).quarantine_metrics


REASON_COUNTS_SQL = sql.reason_counts(_LABELLED_BRONZE)


def csv_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue from an end-to-end run on the CSV files, without a sentiment model."""
    deliveries = write_delivery_folders(spark, data_dir)
    result = run_stages(
        shop.create_scratch_lake(spark),
        deliveries,
        shop.clock(spark),
        lines=LITERAL_LINE_RULES,
    )
    return result.gold.daily_revenue


DELIVERED_REVENUE_SQL = sql.daily_revenue(f"""(
        SELECT DISTINCT folder, {sql.RECORD_COLUMNS}
        FROM {sql.select_well_formed_lines("folder", sql.LITERAL_PARSED_LINES)} WHERE {sql.IS_VALID}
    )""")


def csv_to_gold_run_with_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run bronze, silver and gold with word-list sentiment and return the quarantine metrics."""
    lake = shop.create_scratch_lake(spark)
    ingest_all(lake, write_delivery_folders(spark, data_dir))
    promote(
        lake,
        shop.clock(spark),
        shop.build_word_list_policy(spark, data_dir),
        read_bronze_or_empty(lake),
    )
    return build_gold(lake).quarantine_metrics


DELIVERED_REASON_COUNTS_SQL = sql.reason_counts(
    sql.with_word_list_labels(sql.select_well_formed_lines("folder"))
)


def rerun_guard_and_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return layer totals after each run of the same input: refuse mode twice, append, then reset."""
    lake = shop.create_scratch_lake(spark)
    records_df = shop.read_core_transactions(spark, data_dir)
    run_log = RunLog(spark)
    for if_loaded in ("refuse", "refuse", "append", "reset"):
        try:
            run_stages(lake, [records_df], shop.clock(spark), if_loaded=if_loaded)
            outcome = "completed"
        except AlreadyLoadedError:
            outcome = "refused"
        run_log.add(
            compute_layer_totals(lake).select(F.lit(outcome).alias("outcome"), "*")
        )
    return run_log.table()


TOTALS_PER_RUN_SQL = f"""
    SELECT run_no, outcome,
           loads * (SELECT count(*) FROM core_transactions) AS bronze_rows,
           loads * (SELECT count(*) FROM ({CLEAN_CORE_ROWS_SQL})) AS silver_rows,
           loads * (SELECT count(*) FROM core_transactions WHERE NOT {sql.IS_VALID})
               AS quarantine_rows,
           (loads * (SELECT coalesce(sum(transaction_amount), 0) FROM ({CLEAN_CORE_ROWS_SQL})))
               ::DECIMAL(20, 2) AS total_revenue
    FROM (VALUES (1, 'completed', 1), (2, 'refused', 1), (3, 'completed', 2), (4, 'completed', 1))
        runs(run_no, outcome, loads)
"""


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue after resuming a second run that stopped after the quarantine write."""
    lake = shop.create_scratch_lake(spark)
    bronze_df = shop.bronze(spark, data_dir)
    is_before_cutoff = shop.loaded_before(shop.HALF_YEAR_START)
    lake.bronze.append(bronze_df.filter(is_before_cutoff))
    promote(lake, shop.clock(spark))
    build_gold(lake)

    lake.bronze.append(bronze_df.filter(~is_before_cutoff))
    SilverRun(lake, shop.clock(spark)).write_quarantine()

    return resume(Lake(spark, lake.root)).daily_revenue


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested, clean, quarantined, duplicate and report row counts for a run on bronze."""
    lake = shop.create_scratch_lake(spark)
    bronze_df = shop.bronze(spark, data_dir)
    promote(lake, shop.clock(spark), bronze=bronze_df)
    build_gold(lake)
    return summarize(lake, bronze_df)


RUN_SUMMARY_SQL = f"""
    UNPIVOT (
        SELECT count(*) AS ingested,
               count(DISTINCT ({sql.BRONZE_COLUMNS})) FILTER ({sql.IS_VALID}) AS clean,
               count(*) FILTER (NOT {sql.IS_VALID}) AS quarantined,
               count(*) - count(DISTINCT ({sql.BRONZE_COLUMNS})) AS duplicate_rows_removed,
               count(*) FILTER ({sql.IS_VALID}) - clean AS clean_copies_dropped,
               count(DISTINCT [transaction_date]) FILTER ({sql.IS_VALID}) AS daily_revenue_rows,
               count(DISTINCT {sql.failure_reason_expr(sql.FIELD_RULES)}) AS quarantine_metrics_rows
        FROM bronze_transactions
    ) ON COLUMNS(*) INTO NAME measure VALUE row_count
"""


def _run_silver_and_gold(spark: SparkSession, data_dir: str) -> GoldOutputs:
    lake = shop.create_scratch_lake(spark)
    policy = shop.build_word_list_policy(spark, data_dir)
    promote(lake, shop.clock(spark), policy, shop.bronze(spark, data_dir))
    return build_gold(lake)
