"""Data quality monitoring reports, stored under ``reports/`` for dashboards and alerts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.clock import RunClock
from cupel.operators import corrections, identity, loads, metrics, profiling, quarantine
from cupel.operators.rules import Rule
from cupel.operators.validation import filter_invalid_rows, filter_valid_rows
from cupel.plans.lake import Lake
from cupel.plans.parallel import run_concurrently
from cupel.plans.policy import DEFAULT_POLICY, Policy
from cupel.transactions import (
    CATEGORY_COL,
    KNOWN_VALUES,
    PAYMENT_COL,
    RATING_COL,
    RECORD,
    SENTIMENT_COL,
    format_checks,
    load_day,
    load_month,
)


class MonitoringContext(NamedTuple):
    """Labelled bronze rows, with the rules and as-of date used to validate them."""

    rows: DataFrame
    rules: Sequence[Rule]
    today: date


def _build_failure_spikes_report(feed: MonitoringContext) -> DataFrame:
    df = feed.rows.withColumn("load_day", load_day())
    return metrics.failure_spikes(
        metrics.count_rule_failures(df, feed.rules, ["load_day"]), "load_day"
    )


def _build_value_drift_report(feed: MonitoringContext) -> DataFrame:
    df = feed.rows.withColumn("load_month", load_month())
    return profiling.compute_distribution_drift(
        df, "load_month", [CATEGORY_COL, PAYMENT_COL, RATING_COL]
    )


REPORTS: dict[str, Callable[[MonitoringContext], DataFrame]] = {
    "load_volume": lambda feed: loads.detect_volume_anomalies(feed.rows),
    "arrival_lag": lambda feed: loads.arrival_lag(feed.rows),
    "replayed_loads": lambda feed: loads.replayed_loads(feed.rows.drop(SENTIMENT_COL)),
    "failure_spikes": _build_failure_spikes_report,
    "rule_overlap": lambda feed: metrics.compute_rule_overlap(feed.rows, feed.rules),
    "quarantine_backlog": lambda feed: quarantine.compute_backlog(
        quarantine.get_resend_status(*feed)
    ),
    "quarantine_sample": lambda feed: quarantine.sample_for_review(
        filter_invalid_rows(feed.rows, feed.rules)
    ),
    "top_customers": lambda feed: quarantine.get_top_quarantined_customers(
        feed.rows, feed.rules
    ),
    "conflicting_ids": lambda feed: identity.find_conflicting_ids(
        filter_valid_rows(feed.rows, feed.rules)
    ),
    "column_profile": lambda feed: profiling.profile_columns(feed.rows, RECORD),
    "offending_values": lambda feed: profiling.find_nonconforming_values(
        feed.rows, format_checks()
    ),
    "corrections": lambda feed: corrections.suggest_corrections(
        feed.rows, KNOWN_VALUES
    ),
    "value_drift": _build_value_drift_report,
}


def build_reports(
    lake: Lake,
    clock: RunClock,
    policy: Policy = DEFAULT_POLICY,
    report_names: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Overwrite the named ``REPORTS`` (default: all) from one bronze snapshot and return them as persisted."""
    builders = {name: REPORTS[name] for name in report_names or REPORTS}
    metadata = {"bronze_version": lake.bronze.version, "today": clock.today.isoformat()}
    validation_context = policy.judge(lake, lake.bronze.read(), clock)
    feed = MonitoringContext(
        validation_context.rows, validation_context.rules, clock.today
    )

    def write_report(name: str) -> DataFrame:
        return lake.report(name).overwrite(builders[name](feed), metadata)

    return dict(
        zip(
            builders,
            run_concurrently(
                lake.spark, *(partial(write_report, name) for name in builders)
            ),
        )
    )
