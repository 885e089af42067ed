"""Backfill all historical data after a rule change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.clock import RunClock
from cupel.functions.columns import column
from cupel.operators.rules import Rule
from cupel.operators.validation import FAILURE_REASON_COL, filter_invalid_rows
from cupel.plans.lake import Lake
from cupel.plans.policy import Policy
from cupel.plans.run import LoadMode, rebuild_downstream_layers, require_mode
from cupel.plans.silver import require_finished_run
from cupel.transactions import SENTIMENT_COL

CHANGED_TS_COL = "changed_ts"


def apply_rule_change(lake: Lake, clock: RunClock, policy: Policy) -> DataFrame:
    """Rebuild all layers downstream of bronze under ``policy`` and return the ``changed_verdicts``.

    Changes are appended to the audit table first, before the old quarantine is overwritten.
    Retrying an interrupted backfill does not duplicate audit rows, and rerunning a completed one
    reclassifies nothing.
    """
    require_mode(lake, LoadMode.FULL_RUNS)
    if policy.ignore or policy.max_invalid_share is not None:
        raise ValueError("a backfill compares whole rows, and cannot hold back loads")
    # The metrics table is written last, so its version is unchanged until the backfill completes.
    metadata = {"from": lake.dq_metrics.version, "to": policy.describe(clock.today)}
    audit_table = lake.changed_verdicts
    if any(audit_table.note.get(key) != value for key, value in metadata.items()):
        require_finished_run(lake)
        validation = policy.judge(lake, lake.bronze.read(), clock)
        changes_df = changed_verdicts(
            validation.rows, lake.quarantine.read(), validation.rules
        )
        audit_table.append(
            changes_df.withColumn(CHANGED_TS_COL, F.lit(clock.started)), metadata
        )
    rebuild_downstream_layers(lake, clock, policy)
    return audit_table.last_appended().drop(CHANGED_TS_COL)


def changed_verdicts(
    df: DataFrame, quarantine: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return distinct rows whose failure reason under ``rules`` differs from that in ``quarantine``.

    ``stored_rows`` is the number of copies stored after the change: one in silver, or all of them
    in quarantine. Most rows are valid both before and after the change and are never shuffled.
    """
    old_reason = F.col("old_reason")
    new_reason = F.col("new_reason")
    invalid_df = filter_invalid_rows(df, rules).withColumnRenamed(
        FAILURE_REASON_COL, "new_reason"
    )
    quarantined_df = quarantine.withColumnRenamed(FAILURE_REASON_COL, "old_reason")
    change_type = F.when(new_reason.isNull(), "released").when(
        old_reason.isNull(), "quarantined"
    )
    return (
        invalid_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy(*(column(name) for name in df.columns if name != SENTIMENT_COL))
        .agg(
            F.max(old_reason).alias("old_reason"),
            F.max(new_reason).alias("new_reason"),
            F.count(new_reason).alias("_copies"),
        )
        .filter(~old_reason.eqNullSafe(new_reason))
        .withColumn("movement", change_type.otherwise("reason_changed"))
        .withColumn("stored_rows", F.greatest("_copies", F.lit(1)))
        .drop("_copies")
    )
