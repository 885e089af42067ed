"""Pipeline orchestration: run all stages in order and resume interrupted runs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from enum import Enum
from typing import Literal, NamedTuple, get_args

from pyspark.sql import DataFrame

from cupel.clock import RunClock
from cupel.plans.appends import TableOwnershipError
from cupel.plans.bronze import (
    Delivery,
    IngestionResult,
    read_bronze_or_empty,
    ingest_all,
)
from cupel.plans.gold import GoldOutputs, build_gold, refresh_gold
from cupel.plans.incremental import (
    WATERMARK_KEY,
    merge_new_records,
    require_loads_after_watermark,
)
from cupel.plans.lake import Lake
from cupel.plans.policy import (
    DEFAULT_POLICY,
    VALIDATION_PARAMS_KEY,
    Policy,
    PolicyChangedError,
)
from cupel.plans.silver import SilverOutputs, SilverRun, promote, run_of
from cupel.sources.csv_lines import DEFAULT_LINE_RULES, LineParsingRules
from cupel.sources.table import UNPARTITIONED, Table
from cupel.transactions import LOAD_TS_COL

IfLoaded = Literal["refuse", "append", "reset"]

LAST_INCREMENT_KEY = "increment"


class AlreadyLoadedError(RuntimeError):
    """Raised when a full run is rejected because bronze already exists."""


class LoadMode(Enum):
    """How a lake's silver layer is populated. Only merges deduplicate reloaded records."""

    FULL_RUNS = "full runs"
    MERGES = "merges"
    STREAM = "a stream"


class RunOutputs(NamedTuple):
    bronze: IngestionResult
    silver: SilverOutputs
    gold: GoldOutputs


class IncrementOutputs(NamedTuple):
    clock: RunClock
    bronze: IngestionResult
    gold: GoldOutputs


def run_stages(
    lake: Lake,
    deliveries: Sequence[Delivery],
    clock: RunClock | None = None,
    policy: Policy = DEFAULT_POLICY,
    if_loaded: IfLoaded = "refuse",
    lines: LineParsingRules = DEFAULT_LINE_RULES,
) -> RunOutputs:
    """Ingest ``deliveries`` into bronze, then rebuild silver and gold.

    Reloading the same input would double-count revenue, so if bronze exists the run fails before
    making any changes, unless ``if_loaded`` is ``append`` (add to bronze) or ``reset`` (clear the lake).
    """
    if if_loaded not in get_args(IfLoaded):
        raise ValueError(
            f"if_loaded must be one of {get_args(IfLoaded)}, not {if_loaded!r}"
        )
    if isinstance(deliveries, str) or not isinstance(deliveries, Sequence):
        raise TypeError(
            "deliveries must be a list of paths or tables, one for each load"
        )
    if if_loaded == "reset":
        lake.reset()
    elif if_loaded == "refuse" and lake.bronze.exists():
        raise AlreadyLoadedError(
            f"{lake.bronze.path} exists; append to it or reset the lake"
        )
    require_mode(lake, LoadMode.FULL_RUNS)
    ingestion_result = ingest_all(lake, deliveries, lines)
    fallback_df = None if lake.bronze.exists() else read_bronze_or_empty(lake)
    silver_outputs = promote(lake, clock, policy, bronze=fallback_df)
    return RunOutputs(ingestion_result, silver_outputs, build_gold(lake))


def run_increment(
    lake: Lake,
    run_id: str,
    deliveries: Sequence[Delivery],
    clock: RunClock | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> IncrementOutputs:
    """Run the recurring incremental job: ingest ``deliveries``, merge the new rows and refresh gold.

    ``run_id``, such as the run date, distinguishes a retry from a new run. If it matches the last
    run's ID, ingestion is skipped and any unfinished work is completed using that run's clock.
    """
    require_mode(lake, LoadMode.MERGES)
    clock = clock or RunClock.now(lake.spark)
    last_run = lake.bronze.note.get(LAST_INCREMENT_KEY)
    if last_run and last_run["name"] == run_id:
        ingestion_result = IngestionResult([], {})
        clock = RunClock.from_note(last_run)
    else:
        for delivery in deliveries:
            if isinstance(delivery, DataFrame) and LOAD_TS_COL in delivery.columns:
                require_loads_after_watermark(delivery, lake.silver)
        metadata = {LAST_INCREMENT_KEY: {"name": run_id, **clock.as_note()}}
        ingestion_result = ingest_all(lake, deliveries, note=metadata)
    fallback_df = None if lake.bronze.exists() else read_bronze_or_empty(lake)
    merge_new_records(lake, clock, policy, bronze=fallback_df)
    return IncrementOutputs(clock, ingestion_result, refresh_gold(lake))


def resume(
    lake: Lake, today: date | None = None, policy: Policy = DEFAULT_POLICY
) -> GoldOutputs:
    """Sync downstream layers with bronze using the lake's load mode, without ingesting new data.

    A run interrupted between writes resumes with its original clock and keeps the tables it
    completed. In full-run mode, all tables are rebuilt if bronze has since changed or ``today``
    differs from that run's date. A policy that differs from the last run's is rejected, because the
    mismatch is most likely accidental. To resume a stream, restart it.
    """
    mode = require_mode(lake, LoadMode.FULL_RUNS, LoadMode.MERGES)
    clock = RunClock.now(lake.spark, today)
    last_run = _get_last_run_params(lake)
    if last_run and last_run["policy"] != policy.describe(clock.today):
        raise PolicyChangedError(
            f"resume with the last run's policy: {last_run['policy']}"
        )
    if mode is LoadMode.MERGES:
        merge_new_records(lake, clock, policy)
    else:
        is_same_input = last_run and last_run["bronze_version"] == lake.bronze.version
        can_resume = is_same_input and today in (
            None,
            date.fromisoformat(last_run["today"]),
        )
        SilverRun(lake, clock, policy, begun=last_run if can_resume else None).run(
            skip_written=True
        )
    return refresh_gold(lake)


def rebuild_downstream_layers(
    lake: Lake, clock: RunClock, policy: Policy = DEFAULT_POLICY
) -> GoldOutputs:
    """Rebuild all layers downstream of bronze using the lake's load mode."""
    if require_mode(lake, LoadMode.FULL_RUNS, LoadMode.MERGES) is LoadMode.MERGES:
        # Truncate rather than clear the layers so the load mode is still detectable if the job fails here.
        for layer in filter(Table.exists, _get_validation_tables(lake)):
            layer.replace([UNPARTITIONED], layer.read().limit(0), {WATERMARK_KEY: None})
        merge_new_records(lake, clock, policy)
    else:
        promote(lake, clock, policy)
    return build_gold(lake)


def require_mode(lake: Lake, *allowed_modes: LoadMode) -> LoadMode:
    """Return the lake's load mode, raising ``TableOwnershipError`` if it is not in ``allowed_modes``.

    A lake with no recorded mode defaults to the first allowed mode.
    """
    layer_metadata = [
        layer.note for layer in _get_validation_tables(lake) if layer.exists()
    ]
    mode = allowed_modes[0]
    if LAST_INCREMENT_KEY in lake.bronze.note or any(
        WATERMARK_KEY in metadata for metadata in layer_metadata
    ):
        mode = LoadMode.MERGES
    if any(
        key.startswith("stream:") for metadata in layer_metadata for key in metadata
    ):
        mode = LoadMode.STREAM
    if any(map(run_of, _get_validation_tables(lake))):
        mode = LoadMode.FULL_RUNS
    if mode not in allowed_modes:
        raise TableOwnershipError(
            f"{lake.root} is filled by {mode.value}, which this job would undo"
        )
    return mode


def _get_validation_tables(lake: Lake) -> list[Table]:
    return [lake.silver, lake.quarantine, lake.dq_metrics]


def _get_last_run_params(lake: Lake) -> dict | None:
    """Return the parameters of the latest run or merge that committed at least one write."""
    run_params = filter(
        None,
        (
            run_of(layer) or layer.note.get(VALIDATION_PARAMS_KEY)
            for layer in _get_validation_tables(lake)
        ),
    )
    return max(
        run_params,
        key=lambda params: datetime.fromisoformat(params["started"]),
        default=None,
    )
