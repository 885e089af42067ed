"""The silver stage: label, validate and deduplicate the full bronze layer."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.clock import RunClock
from cupel.operators.duplicates import deduplicate
from cupel.operators.metrics import RULE_NAME, compute_metrics_from_split
from cupel.operators.rules import get_applicable_rules
from cupel.operators.validation import filter_invalid_rows, filter_valid_rows
from cupel.plans.appends import merge_totals
from cupel.plans.gate import get_accepted_load_counts, apply_quality_gate
from cupel.plans.lake import Lake
from cupel.plans.parallel import run_concurrently
from cupel.plans.policy import DEFAULT_POLICY, Policy
from cupel.sentiment.scorer import with_sentiment
from cupel.sources.table import Table
from cupel.transactions import METRICS_TS_COL, REVIEW_COL, SENTIMENT_COL, SILVER_TS_COL


class UnfinishedRunError(RuntimeError):
    """Raised when silver and quarantine were written by different runs."""


class SilverOutputs(NamedTuple):
    silver: DataFrame
    quarantine: DataFrame
    dq_metrics: DataFrame


def promote(
    lake: Lake,
    clock: RunClock | None = None,
    policy: Policy = DEFAULT_POLICY,
    bronze: DataFrame | None = None,
) -> SilverOutputs:
    """Overwrite silver, quarantine and dq_metrics, and return the persisted tables.

    Reads the lake's bronze layer by default. Pass ``bronze`` to use data stored elsewhere.
    """
    return SilverRun(lake, clock, policy, bronze).run()


def overwrite_metrics(
    lake: Lake, metrics_df: DataFrame, clock: RunClock, metadata: dict | None = None
) -> DataFrame:
    """Overwrite dq_metrics with ``metrics_df``, preserving the table's schema."""
    timestamped_df = metrics_df.withColumn(METRICS_TS_COL, F.lit(clock.started))
    return lake.dq_metrics.overwrite(timestamped_df, metadata, keep_schema=True)


def accumulate_metrics(
    lake: Lake, new_metrics_df: DataFrame, clock: RunClock, metadata: dict
) -> None:
    """Add the counts for a new batch to the running totals in dq_metrics."""
    overwrite_metrics(
        lake,
        merge_totals(lake.dq_metrics, new_metrics_df, [RULE_NAME]),
        clock,
        metadata,
    )


def with_silver_timestamp(clean_df: DataFrame, clock: RunClock) -> DataFrame:
    """Add the silver timestamp column, set to the run's start time."""
    return clean_df.withColumn(SILVER_TS_COL, F.lit(clock.started))


def run_of(table: Table) -> dict | None:
    """Return the metadata of the silver run that wrote ``table``."""
    return table.note.get("run")


def require_finished_run(lake: Lake) -> None:
    if run_of(lake.silver) != run_of(lake.quarantine):
        raise UnfinishedRunError(
            f"the silver stage in {lake.root} stopped halfway; resume it"
        )


class SilverRun:
    """A validation run that writes silver, quarantine and dq_metrics. See ``promote`` for arguments.

    The input is scanned twice and each row is shuffled at most once: valid rows for deduplication,
    invalid rows for counting duplicates. Each table stores the metadata of the run that wrote it.
    To resume an interrupted run, pass that metadata as ``begun``.
    """

    def __init__(
        self,
        lake: Lake,
        clock: RunClock | None = None,
        policy: Policy = DEFAULT_POLICY,
        bronze: DataFrame | None = None,
        begun: dict | None = None,
    ):
        bronze_version = None
        if bronze is None:
            bronze_version = lake.bronze.version
            bronze = lake.bronze.read()
        df, rules, clock, run_config = policy.judge(
            lake, bronze, clock or RunClock.now(lake.spark), begun
        )
        self._counted, self._weight = bronze, None
        if policy.max_invalid_share is not None:
            df = apply_quality_gate(lake, df, rules, policy.max_invalid_share)
            self._counted = get_accepted_load_counts(lake)
            self._weight = "row_count"
        self.lake = lake
        self.rows = df
        self.clock = clock
        self.policy = policy
        self.rules = get_applicable_rules(rules, df)
        self.description = run_config | {"bronze_version": bronze_version}
        self._note = {"run": self.description}

    def run(self, skip_written: bool = False) -> SilverOutputs:
        """Write all three tables. With ``skip_written``, skip those this run already wrote."""
        lake = self.lake

        def needs_write(table: Table) -> bool:
            return not skip_written or run_of(table) != self.description

        writers = {
            lake.quarantine: self.write_quarantine,
            lake.silver: self.write_silver,
        }
        run_concurrently(
            lake.spark,
            *(write for table, write in writers.items() if needs_write(table)),
        )
        if needs_write(lake.dq_metrics):
            self.write_metrics()
        return SilverOutputs(
            lake.silver.read(), lake.quarantine.read(), lake.dq_metrics.read()
        )

    def write_quarantine(self) -> None:
        self.lake.quarantine.overwrite(
            filter_invalid_rows(self.rows, self.rules), self._note
        )

    def write_silver(self) -> None:
        valid_df = filter_valid_rows(self.rows, self.rules)
        scorer = self.policy.scorer
        ignored_cols = self.policy.ignore
        if scorer and scorer.repeatable and REVIEW_COL in valid_df.columns:
            # Score sentiment after the deduplication shuffle so duplicates are scored only once.
            clean_df = with_sentiment(
                deduplicate(valid_df.drop(SENTIMENT_COL), ignored_cols), scorer
            )
        else:
            clean_df = deduplicate(valid_df, ignored_cols)
        self.lake.silver.overwrite(
            with_silver_timestamp(clean_df, self.clock), self._note
        )

    def write_metrics(self) -> None:
        """Write metrics from the persisted silver and quarantine, keeping all three consistent."""
        silver_df = self.lake.silver.read()
        quarantine_df = self.lake.quarantine.read()
        rule_names = [rule.name for rule in self.rules]
        ignored_cols = self.policy.ignore
        metrics_df = compute_metrics_from_split(
            self._counted,
            silver_df,
            quarantine_df,
            rule_names,
            ignored_cols,
            self._weight,
        )
        overwrite_metrics(self.lake, metrics_df, self.clock, self._note)
