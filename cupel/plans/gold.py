"""Gold stage: build aggregate reports from the persisted silver and quarantine layers."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from cupel.operators.quarantine import reason_counts
from cupel.operators.revenue import daily_revenue
from cupel.operators.validation import FAILURE_REASON_COL
from cupel.plans.appends import upsert_totals
from cupel.plans.lake import Lake
from cupel.plans.parallel import run_concurrently
from cupel.plans.silver import require_finished_run
from cupel.sources.table import Table
from cupel.transactions import DATE_COL

SOURCE_VERSION_KEY = "source_version"


class GoldOutputs(NamedTuple):
    daily_revenue: DataFrame
    quarantine_metrics: DataFrame


class _ReportSpec(NamedTuple):
    """A report that aggregates ``source`` by ``key`` using ``totals`` and writes to ``table``."""

    table: Table
    source: Table
    totals: Callable[[DataFrame], DataFrame]
    key: str

    def is_behind_by(self, num_versions: int) -> bool:
        return (
            self.table.note.get(SOURCE_VERSION_KEY)
            == self.source.version - num_versions
        )

    def build(self) -> DataFrame:
        metadata = {SOURCE_VERSION_KEY: self.source.version}
        return self.table.overwrite(self.totals(self.source.read()), metadata)

    def refresh(self) -> DataFrame:
        if self.is_behind_by(0):
            return self.table.read()
        if (
            self.is_behind_by(1)
            and (appended_df := self.source.last_appended()) is not None
        ):
            metadata = {SOURCE_VERSION_KEY: self.source.version}
            return upsert_totals(
                self.table, self.totals(appended_df), [self.key], metadata
            )
        return self.build()


def build_gold(lake: Lake) -> GoldOutputs:
    """Overwrite the daily revenue and quarantine reports and return the persisted results."""
    require_finished_run(lake)
    return GoldOutputs(
        *run_concurrently(
            lake.spark, *(report.build for report in _get_report_specs(lake))
        )
    )


def refresh_gold(lake: Lake) -> GoldOutputs:
    """Like ``build_gold``, but skip up-to-date reports and read only new rows after a single append."""
    require_finished_run(lake)
    return GoldOutputs(
        *run_concurrently(
            lake.spark, *(report.refresh for report in _get_report_specs(lake))
        )
    )


def is_gold_current(lake: Lake) -> bool:
    """Return whether both reports reflect the current versions of silver and quarantine."""
    return all(report.is_behind_by(0) for report in _get_report_specs(lake))


def _get_report_specs(lake: Lake) -> list[_ReportSpec]:
    return [
        _ReportSpec(lake.daily_revenue, lake.silver, daily_revenue, DATE_COL),
        _ReportSpec(
            lake.quarantine_metrics, lake.quarantine, reason_counts, FAILURE_REASON_COL
        ),
    ]
