"""Lake maintenance: roll back replayed loads and reprocess quarantined rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.clock import RunClock
from cupel.operators.duplicates import get_new_rows
from cupel.operators.joins import lookup
from cupel.operators.loads import replayed_loads
from cupel.operators.validation import FAILURE_REASON_COL, failed_rule_names, split
from cupel.plans.gold import GoldOutputs
from cupel.plans.incremental import WATERMARK_KEY, get_new_records
from cupel.plans.lake import Lake
from cupel.plans.policy import DEFAULT_POLICY, Policy
from cupel.plans.run import LoadMode, rebuild_downstream_layers, require_mode
from cupel.plans.silver import require_finished_run, with_silver_timestamp
from cupel.sources.scratch import materialize
from cupel.sources.table import UNPARTITIONED
from cupel.transactions import LOAD_TS_COL, SILVER_TS_COL


def roll_back_replayed_loads(
    lake: Lake, clock: RunClock, policy: Policy = DEFAULT_POLICY
) -> GoldOutputs:
    """Delete bronze loads that only duplicate earlier records, then rebuild the downstream layers.

    The loads are recorded in ``removed_loads`` first. Only the files containing them are rewritten.
    Rerun to complete an interrupted rollback.
    """
    require_mode(lake, LoadMode.FULL_RUNS, LoadMode.MERGES)
    replays_df = materialize(
        replayed_loads(lake.bronze.read()).filter("is_full_replay"), "replays"
    )
    timestamps_df = replays_df.select(LOAD_TS_COL)
    if files := lake.bronze.files_with(
        lambda df: lookup(df, timestamps_df, [LOAD_TS_COL], "left_semi")
    ):
        metadata = {"bronze_version": lake.bronze.version}
        if lake.removed_loads.note != metadata:
            lake.removed_loads.append(
                replays_df.withColumn("removed_ts", F.lit(clock.started)), metadata
            )
        remaining_df = lookup(
            lake.bronze.read(files), timestamps_df, [LOAD_TS_COL], "left_anti"
        )
        lake.bronze.replace(files, remaining_df)
    return rebuild_downstream_layers(lake, clock, policy)


def reprocess_quarantine(
    lake: Lake, clock: RunClock, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Revalidate quarantine as of ``clock``, move newly valid rows to silver and return them.

    Rows that still fail get updated failure reasons. Rows quarantined by a rule missing from
    ``policy`` are left unchanged. Bronze is not read. A release interrupted between its two writes
    is completed using its original as-of date, so no row is lost or released twice.
    """
    require_finished_run(lake)
    release_number = lake.quarantine.note.get("release", 0) + 1
    silver_metadata = lake.silver.note
    is_resuming = silver_metadata.get("release") == release_number
    as_of_date = (
        date.fromisoformat(silver_metadata["released_on"])
        if is_resuming
        else clock.today
    )
    metadata = {"release": release_number, "released_on": as_of_date.isoformat()}

    quarantine_df = lake.quarantine.read()
    rules = policy.rules(as_of_date)
    can_revalidate = F.forall(
        failed_rule_names(), lambda name: name.isin([rule.name for rule in rules])
    )
    valid_df, invalid_df = split(
        quarantine_df.filter(can_revalidate).drop(FAILURE_REASON_COL),
        rules,
        policy.ignore,
    )
    if WATERMARK_KEY in silver_metadata:
        # In merge mode, silver may already contain the same record from a later delivery.
        valid_df = get_new_records(valid_df, lake.silver, policy)
    elif is_resuming:
        valid_df = get_new_rows(
            valid_df, lake.silver.read().drop(SILVER_TS_COL), policy.ignore
        )
    lake.silver.append(with_silver_timestamp(valid_df, clock), metadata)
    lake.quarantine.replace(
        [UNPARTITIONED],
        invalid_df.unionByName(quarantine_df.filter(~can_revalidate)),
        metadata,
    )
    return lake.silver.last_appended().drop(SILVER_TS_COL)
