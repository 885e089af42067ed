"""Compare every query that has reference SQL with DuckDB on typical, edge-case and empty data."""

import re
from functools import partial

import pytest

from cupel.plans.parallel import run_concurrently
from cupel.queries import (
    incremental,
    ingestion,
    loads,
    monitoring,
    profiling,
    quarantine,
    revenue,
    sentiment,
    stages,
    streams,
    upkeep,
    validation,
)
from tests.support.plans import get_query_plan
from tests.support.sql import assert_matches_sql

SQL_BY_QUERY = {
    ingestion.bronze_ingest: ingestion.LOADED_RECORDS_SQL,
    ingestion.csv_file_audit: ingestion.FILE_AUDIT_SQL,
    ingestion.csv_ingest_with_rejects: ingestion.LINE_OUTCOMES_SQL,
    ingestion.csv_export_roundtrip: ingestion.EXPORTED_RECORDS_SQL,
    stages.silver_promote: stages.SILVER_ROWS_SQL,
    stages.silver_quarantine: stages.QUARANTINED_ROWS_SQL,
    stages.silver_dq_metrics: stages.RULE_METRICS_SQL,
    stages.layer_overwrite_new_schema: stages.CLEAN_CORE_ROWS_SQL,
    stages.gold_daily_revenue: stages.REVENUE_WITH_SENTIMENT_SQL,
    stages.gold_quarantine_metrics: stages.REASON_COUNTS_SQL,
    stages.csv_to_gold_run: stages.DELIVERED_REVENUE_SQL,
    stages.csv_to_gold_run_with_sentiment: stages.DELIVERED_REASON_COUNTS_SQL,
    stages.rerun_guard_and_reset: stages.TOTALS_PER_RUN_SQL,
    stages.resume_after_stop: revenue.DAILY_REVENUE_SQL,
    stages.run_summary: stages.RUN_SUMMARY_SQL,
    validation.validate_prelabelled: validation.PRELABELLED_SPLIT_SQL,
    validation.custom_rules_any_table: validation.LINE_ITEM_SPLIT_SQL,
    validation.exact_duplicate_groups: validation.DUPLICATE_ROWS_SQL,
    validation.conflicting_transaction_ids: validation.CONFLICTING_IDS_SQL,
    validation.duplicate_id_clusters: validation.ID_CLUSTERS_SQL,
    validation.transaction_history: validation.VERSION_HISTORY_SQL,
    validation.foreign_key_checks: validation.KEY_MATCHES_SQL,
    incremental.silver_incremental_merge: incremental.FIRST_ARRIVALS_SQL,
    incremental.silver_upsert_latest: incremental.LATEST_VERSIONS_SQL,
    incremental.gold_late_row_restatement: incremental.RESTATED_DAYS_SQL,
    loads.load_quality_gate: loads.LOAD_STATUS_SQL,
    loads.replayed_loads: loads.LOAD_ORIGINS_SQL,
    loads.rollback_replayed_loads: loads.REVENUE_WITHOUT_REPLAYS_SQL,
    loads.layer_reconciliation: loads.RECONCILIATION_SQL,
    loads.arrival_lag: loads.ARRIVAL_LAG_SQL,
    loads.load_volume_alerts: loads.VOLUME_ALERTS_SQL,
    quarantine.quarantine_release_matured: quarantine.RELEASED_ROWS_SQL,
    quarantine.quarantine_resolved_by_resend: quarantine.RESEND_STATUS_SQL,
    quarantine.quarantine_backlog: quarantine.BACKLOG_SQL,
    quarantine.missing_id_recovery: quarantine.RECOVERED_IDS_SQL,
    quarantine.top_quarantined_customers: quarantine.TOP_CUSTOMERS_SQL,
    monitoring.rule_failure_spikes: monitoring.FAILURE_SPIKES_SQL,
    monitoring.rule_overlap: monitoring.RULE_OVERLAP_SQL,
    monitoring.quality_scorecard: monitoring.SCORECARD_SQL,
    profiling.column_profile: profiling.COLUMN_PROFILE_SQL,
    profiling.convention_checks: profiling.INVALID_VALUES_SQL,
    profiling.value_corrections: profiling.CORRECTIONS_SQL,
    profiling.value_mix_drift: profiling.DISTRIBUTION_DRIFT_SQL,
    revenue.daily_revenue: revenue.DAILY_REVENUE_SQL,
    revenue.revenue_trend_and_gaps: revenue.REVENUE_TREND_SQL,
    revenue.revenue_rollup: revenue.REVENUE_ROLLUP_SQL,
    revenue.revenue_overstatement: revenue.OVERSTATEMENT_SQL,
    revenue.semantic_rule_impact: revenue.RULE_IMPACT_SQL,
    sentiment.review_sentiment_wordlist: sentiment.REVIEW_SCORES_SQL,
    sentiment.sentiment_by_rating: sentiment.LABELS_BY_RATING_SQL,
    sentiment.sentiment_label_store: sentiment.STORED_LABELS_SQL,
    sentiment.sentiment_wordlist_evaluation: sentiment.CONFUSION_COUNTS_SQL,
    sentiment.sentiment_word_weights: sentiment.WORD_WEIGHTS_SQL,
    streams.stream_bronze_ingest: streams.LOADED_FILES_SQL,
    streams.stream_validate_and_route: streams.ROUTED_ROWS_SQL,
    streams.stream_dedup_across_loads: streams.UNIQUE_RECORDS_SQL,
    streams.stream_daily_revenue: revenue.DAILY_REVENUE_SQL,
    streams.stream_dq_metrics: streams.DAILY_METRICS_SQL,
    streams.stream_csv_to_gold_run: streams.STREAMED_REPORTS_SQL,
    incremental.incremental_run_to_gold: incremental.TOTALS_PER_INCREMENT_SQL,
    upkeep.rule_change_backfill: upkeep.VALIDATION_CHANGES_SQL,
    upkeep.customer_erasure: upkeep.ERASED_LAYERS_SQL,
}

# Queries that choose a join strategy based on the measured size of their inputs.
SIZE_AWARE_QUERIES = [
    loads.load_quality_gate,
    loads.rollback_replayed_loads,
    quarantine.missing_id_recovery,
    quarantine.quarantine_resolved_by_resend,
    streams.stream_bronze_ingest,
    upkeep.customer_erasure,
    validation.conflicting_transaction_ids,
    validation.duplicate_id_clusters,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, query, data_root, odd_shop, empty_shop):
    def check_dataset(data_dir):
        result_df = query(spark.newSession(), str(data_dir))
        assert_matches_sql(result_df, SQL_BY_QUERY[query], data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
        )

    data_dirs = (data_root / "sf0.001", odd_shop, empty_shop)
    run_concurrently(
        spark, *(partial(check_dataset, data_dir) for data_dir in data_dirs)
    )


@pytest.mark.parametrize("query", SIZE_AWARE_QUERIES)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, query, odd_shop, as_if_huge
):
    assert_matches_sql(query(spark, str(odd_shop)), SQL_BY_QUERY[query], odd_shop)
