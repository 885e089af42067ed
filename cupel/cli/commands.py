"""Subcommand handlers. Each takes the Spark session and parsed options, and prints a summary."""

from __future__ import annotations

import json
from argparse import Namespace
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cupel.clock import RunClock
from cupel.models.sentiment import make_model_scorer, train_sentiment_model
from cupel.models.text import TextClassifier
from cupel.operators.rules import sql_rule
from cupel.operators.suggestions import suggest_rules
from cupel.operators.synthetic import generate_feed_with_defects
from cupel.plans.backfill import apply_rule_change
from cupel.plans.bronze import IngestionResult, ingest_all, salvage
from cupel.plans.erasure import erase_customers
from cupel.plans.gold import GoldOutputs, build_gold, refresh_gold
from cupel.plans.incremental import merge_new_records
from cupel.plans.lake import Lake
from cupel.plans.monitoring import build_reports
from cupel.plans.policy import Policy
from cupel.plans.repair import reprocess_quarantine, roll_back_replayed_loads
from cupel.plans.run import resume as resume_run
from cupel.plans.run import run_increment, run_stages
from cupel.plans.silver import promote
from cupel.plans.summary import summarize
from cupel.sentiment.evaluation import get_labelled_examples
from cupel.sentiment.external import sql_function_scorer
from cupel.sentiment.scorer import Scorer
from cupel.sentiment.wordlist import english_word_list, word_list_scorer
from cupel.sources.csv_files import MalformedCsvError, export
from cupel.sources.csv_lines import FILE, REJECT_REASON_COL, audit_files, read_lines
from cupel.sources.scratch import new_scratch_path, write_and_reread
from cupel.streaming.ingest import start_all_stages
from cupel.streaming.runner import StreamSettings
from cupel.transactions import RECORD, RECORD_SCHEMA, transaction_rules

MAX_DISPLAY_ROWS = 100


def generate(spark: SparkSession, options: Namespace) -> None:
    """Write synthetic CSV transactions with a known count of each defect type."""
    today = RunClock.now(spark, options.today).today
    export(
        generate_feed_with_defects(spark, options.rows, today, options.seed),
        options.folder,
    )
    print(
        f"Wrote {options.rows:,} transactions and their planted copies to {options.folder}"
    )


def audit(spark: SparkSession, options: Namespace) -> None:
    """Validate CSV files without loading them. Save per-file results and print the worst files."""
    output_path = options.output or new_scratch_path(spark, "audit")
    audit_df = write_and_reread(
        audit_files(read_lines(spark, options.path), RECORD_SCHEMA), output_path
    )
    _show_rows(
        audit_df.orderBy(audit_df.malformed_lines.desc(), "header_matches", *FILE)
    )
    rejected_count = audit_df.filter(audit_df.malformed_lines > 0).count()
    print(
        f"{rejected_count:,} of {audit_df.count():,} files would be refused; all verdicts are in {output_path}"
    )


def bronze(spark: SparkSession, options: Namespace) -> None:
    """Append CSV inputs to bronze. An input with a malformed line is rejected entirely."""
    lake = _open_lake(spark, options)
    if options.salvage:
        for path in _get_input_paths(options):
            _show_rows(
                salvage(lake, read_lines(spark, path))
                .groupBy(REJECT_REASON_COL)
                .count()
            )
        return
    result = ingest_all(lake, _get_input_paths(options), **dict(options.csv_option))
    print(
        f"Appended {sum(load.count() for load in result.loads):,} rows to {lake.bronze.path}"
    )
    _raise_if_files_rejected(result)


def silver(spark: SparkSession, options: Namespace) -> None:
    """Validate all of bronze, and overwrite silver, quarantine and dq_metrics."""
    lake, clock, policy = _build_run_context(spark, options)
    _show_rows(promote(lake, clock, policy).dq_metrics)
    if policy.max_invalid_share is not None:
        _show_rows(lake.load_verdicts.read().groupBy("status").count())
    _print_split_counts(lake)


def gold(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the gold reports from the silver and quarantine tables."""
    _print_report_summary(build_gold(_open_lake(spark, options)))


def run(spark: SparkSession, options: Namespace) -> None:
    """Run bronze, silver and gold. Fails if bronze exists, unless --append or --reset is set."""
    lake, clock, policy = _build_run_context(spark, options)
    outputs = run_stages(
        lake, _get_input_paths(options), clock, policy, options.if_loaded
    )
    _show_rows(summarize(lake))
    _raise_if_files_rejected(outputs.bronze)


def resume(spark: SparkSession, options: Namespace) -> None:
    """Resume an interrupted run without ingesting new data."""
    lake = _open_lake(spark, options)
    resume_run(lake, options.today, _build_policy(spark, options))
    _show_rows(summarize(lake))


def merge(spark: SparkSession, options: Namespace) -> None:
    """Incrementally merge new bronze loads into the downstream layers, deduplicating records."""
    lake, clock, policy = _build_run_context(spark, options)
    merge_new_records(lake, clock, policy)
    refresh_gold(lake)
    _show_rows(summarize(lake))


def increment(spark: SparkSession, options: Namespace) -> None:
    """Ingest CSV inputs and merge them through to gold. Idempotent for a given run name."""
    lake, clock, policy = _build_run_context(spark, options)
    outputs = run_increment(
        lake, options.name, _get_input_paths(options), clock, policy
    )
    _show_rows(summarize(lake))
    _raise_if_files_rejected(outputs.bronze)


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Apply updated rules to all historical data, and record every changed validation result."""
    _show_rows(
        apply_rule_change(*_build_run_context(spark, options))
        .groupBy("movement")
        .count()
    )


def erase(spark: SparkSession, options: Namespace) -> None:
    """Erase customers' ids and reviews from all layers, leaving the reports unchanged."""
    residual_paths = erase_customers(
        _open_lake(spark, options), spark.read.parquet(options.customers)
    )
    print("The customers are erased from the current layers.")
    if residual_paths:
        print(
            "Earlier copies remain until you delete these folders:",
            *residual_paths,
            sep="\n",
        )


def release(spark: SparkSession, options: Namespace) -> None:
    """Move quarantined rows that now pass validation into silver, and rebuild the reports."""
    lake, clock, policy = _build_run_context(spark, options)
    print(f"Released {reprocess_quarantine(lake, clock, policy).count():,} rows")
    _print_report_summary(build_gold(lake))


def rollback(spark: SparkSession, options: Namespace) -> None:
    """Remove bronze loads that only duplicate earlier records, and rebuild downstream layers."""
    lake, clock, policy = _build_run_context(spark, options)
    roll_back_replayed_loads(lake, clock, policy)
    _show_rows(summarize(lake))


def stream(spark: SparkSession, options: Namespace) -> None:
    """Stream CSV files through all stages as they arrive."""
    lake = _open_lake(spark, options)
    policy = _build_policy(spark, options)
    settings = StreamSettings(options.checkpoint, options.interval)
    start_all_stages(
        lake, options.inbox, settings, policy, options.today
    ).awaitTermination()
    if lake.silver.exists():
        _print_split_counts(lake)


def monitor(spark: SparkSession, options: Namespace) -> None:
    """Write feed monitoring reports: volume, lag, failure spikes, outliers and more."""
    lake, clock, policy = _build_run_context(spark, options)
    for name, report in build_reports(lake, clock, policy, options.only).items():
        print(f"Wrote {report.count():,} rows to {lake.report(name).path}")


def suggest(spark: SparkSession, options: Namespace) -> None:
    """Suggest rules that nearly all silver rows satisfy, printed as JSON for --rules."""
    silver_df = _open_lake(spark, options).silver.read()
    suggestions = suggest_rules(
        silver_df, [name for name in RECORD if name in silver_df.columns]
    )
    print(json.dumps([suggestion._asdict() for suggestion in suggestions], indent=2))


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a sentiment model on human-labelled reviews and save it."""
    model = train_sentiment_model(
        get_labelled_examples(spark.read.parquet(options.labelled))
    )
    model.save(spark, options.folder)
    print(f"Stored a model for {', '.join(model.classes)} in {options.folder}")


def show(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a table."""
    _open_lake(spark, options).table(options.table).read().show(
        options.rows, truncate=60
    )


def _open_lake(spark: SparkSession, options: Namespace) -> Lake:
    return Lake(spark, options.root, options.format)


def _get_input_paths(options: Namespace) -> list[str]:
    return options.deliveries or [f"{options.root}/input"]


def _build_run_context(
    spark: SparkSession, options: Namespace
) -> tuple[Lake, RunClock, Policy]:
    return (
        _open_lake(spark, options),
        RunClock.now(spark, options.today),
        _build_policy(spark, options),
    )


def _build_policy(spark: SparkSession, options: Namespace) -> Policy:
    rule_configs = (
        json.loads(Path(options.rules).read_text("utf-8")) if options.rules else []
    )
    custom_rules = [sql_rule(**config) for config in rule_configs]
    return Policy(
        scorer=_build_scorer(spark, options),
        rules=lambda today: [*transaction_rules(today), *custom_rules],
        max_invalid_share=getattr(options, "max_invalid_share", None),
    )


def _build_scorer(spark: SparkSession, options: Namespace) -> Scorer | None:
    if options.english_words:
        return word_list_scorer(english_word_list(spark), "english_words")
    if options.words:
        return word_list_scorer(
            spark.read.parquet(options.words), options.words, options.by_join
        )
    if options.model:
        return make_model_scorer(
            TextClassifier.load(spark, options.model), options.model
        )
    if options.sql_function:
        return sql_function_scorer(
            options.sql_function, concurrency=options.concurrency
        )
    return None


def _raise_if_files_rejected(result: IngestionResult) -> None:
    if result.refused:
        raise MalformedCsvError("\n".join(map(str, result.refused.values())))


def _show_rows(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_split_counts(lake: Lake) -> None:
    silver_count = lake.silver.read().count()
    quarantine_count = lake.quarantine.read().count()
    print(f"Silver holds {silver_count:,} rows and quarantine {quarantine_count:,}")


def _print_report_summary(reports: GoldOutputs) -> None:
    date_count = reports.daily_revenue.count()
    reason_count = reports.quarantine_metrics.count()
    print(
        f"Reported revenue for {date_count:,} dates and {reason_count:,} combinations of failure reasons"
    )
