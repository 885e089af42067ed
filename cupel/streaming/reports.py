"""Reports that are updated incrementally after every batch, including late-arriving rows.

Each report has a companion table with a fingerprint of every distinct row already counted. The
aggregates of a batch's new rows are added to the stored report, which has a few rows per day.

For a stream that runs past midnight, build the rules with ``current_date()`` as the reference date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.hashing import fingerprint
from cupel.operators.metrics import RULE_NAME, compute_incremental_metrics
from cupel.operators.revenue import daily_revenue
from cupel.operators.rules import Rule, get_applicable_rules
from cupel.operators.validation import filter_valid_rows
from cupel.plans.appends import upsert_totals, persisted, filter_new_rows
from cupel.sources.table import Table
from cupel.streaming.runner import MicroBatch, StreamSettings, start
from cupel.transactions import AMOUNT_COL, DATE_COL, LOAD_TS_COL, load_day


def start_daily_revenue(
    report: Table, bronze: DataFrame, settings: StreamSettings, rules: Sequence[Rule]
) -> StreamingQuery:
    """Maintain in ``report`` the daily revenue of all deduplicated valid rows seen so far."""

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(report):
            with persisted(batch.rows) as batch_df:
                new_df = _deduplicate_across_batches(batch, report, batch_df)
            upsert_totals(report, daily_revenue(new_df), [DATE_COL], batch.note)

    valid_df = filter_valid_rows(bronze, rules).select(
        _record_fingerprint(bronze), LOAD_TS_COL, DATE_COL, AMOUNT_COL
    )
    return start(valid_df, settings, process_batch)


def start_daily_metrics(
    report: Table, bronze: DataFrame, settings: StreamSettings, rules: Sequence[Rule]
) -> StreamingQuery:
    """Maintain in ``report`` the per-rule failure counts and duplicate count of each load day."""
    rules_by_flag = {
        f"_fails_{i}": rule
        for i, rule in enumerate(get_applicable_rules(rules, bronze))
    }
    flag_rules = [
        Rule(rule.name, F.col(flag), [flag], null_fails=False)
        for flag, rule in rules_by_flag.items()
    ]

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_in(report):
            return
        with persisted(batch.rows) as batch_df:
            new_df = _deduplicate_across_batches(
                batch, report, batch_df.drop(*rules_by_flag)
            )
            dated_dfs = (
                df.withColumn("load_day", load_day()) for df in (batch_df, new_df)
            )
            metrics_df = compute_incremental_metrics(
                *dated_dfs, flag_rules, by=["load_day"]
            )
            upsert_totals(report, metrics_df, ["load_day", RULE_NAME], batch.note)

    flag_cols = (rule.fails.alias(flag) for flag, rule in rules_by_flag.items())
    return start(
        bronze.select(_record_fingerprint(bronze), LOAD_TS_COL, *flag_cols),
        settings,
        process_batch,
    )


def _record_fingerprint(bronze: DataFrame) -> Column:
    return fingerprint(name for name in bronze.columns if name != LOAD_TS_COL).alias(
        "record"
    )


def _deduplicate_across_batches(
    batch: MicroBatch, report: Table, df: DataFrame
) -> DataFrame:
    """Record and return the distinct fingerprinted rows of ``df`` not yet counted in ``report``."""
    seen_table = Table(
        report.spark, f"{report.path}_seen/{batch.stream_id}", report.file_format
    )
    batch.append_once(
        seen_table,
        filter_new_rows(df, [seen_table], LOAD_TS_COL, "record"),
        by_month_of=LOAD_TS_COL,
    )
    return seen_table.last_appended()
