"""Validate bronze rows as they arrive.

Rows are deduplicated against the stored tables, without streaming state or event-time watermarks,
so late data is never dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.clock import RunClock
from cupel.operators.metrics import compute_incremental_metrics
from cupel.operators.rules import Rule
from cupel.operators.validation import filter_invalid_rows, filter_valid_rows
from cupel.plans.appends import (
    is_coalescing_enabled,
    compute_batch_stats,
    persisted,
    build_timestamp_metadata,
    filter_new_rows,
)
from cupel.plans.incremental import get_new_records
from cupel.plans.lake import Lake
from cupel.plans.parallel import run_concurrently
from cupel.plans.policy import DEFAULT_POLICY, VALIDATION_PARAMS_KEY, Policy
from cupel.plans.silver import accumulate_metrics, with_silver_timestamp
from cupel.sources.table import Table
from cupel.streaming.runner import MicroBatch, StreamSettings, start
from cupel.transactions import (
    INGESTION_COLUMNS,
    DATE_COL,
    ID_COL,
    LOAD_TS_COL,
    SENTIMENT_COL,
)


def start_routing(
    lake: Lake,
    bronze: DataFrame,
    settings: StreamSettings,
    policy: Policy = DEFAULT_POLICY,
    today: date | None = None,
) -> StreamingQuery:
    """Start a query that applies ``route`` to each micro-batch of a bronze stream."""
    require_routable_policy(policy)
    return start(bronze, settings, partial(route, lake, policy=policy, today=today))


def require_routable_policy(policy: Policy) -> None:
    if policy.ignore or policy.max_invalid_share is not None:
        raise ValueError("routing compares whole rows, and cannot hold back loads")


def route(lake: Lake, batch: MicroBatch, policy: Policy, today: date | None) -> None:
    """Append a batch's invalid rows to quarantine and new valid rows to silver, and update metrics.

    Without ``today``, a batch is validated as of the date of its first commit, even if a restart
    completes it the next day. The batch is read and labelled once, and the layers are scanned for
    duplicates only if its load timestamps reach back to those of earlier batches.
    """
    layers = [lake.silver, lake.quarantine]
    if all([batch.is_in(layer) for layer in layers]):
        return
    saved_params = (
        lake.dq_metrics.note[VALIDATION_PARAMS_KEY]
        if batch.is_in(lake.dq_metrics)
        else None
    )
    batch_df, rules, clock, validation_params = policy.judge(
        lake, batch.rows, RunClock.now(lake.spark, today), saved_params
    )
    with persisted(batch_df):
        # This also materializes the cache; otherwise both metrics branches would compute it at once.
        stats = compute_batch_stats(batch_df, LOAD_TS_COL)
        # Duplicates labelled in the same batch share a label, and ignoring the column costs a sort.
        labels_agree = stats.follows(layers) and SENTIMENT_COL not in batch.rows.columns
        ignored_cols = [] if labels_agree else [SENTIMENT_COL]
        unseen_df = filter_new_rows(
            batch_df, layers, LOAD_TS_COL, ID_COL, ignored_cols, stats
        )
        # A single-month batch needs no second shuffle if small partitions are coalesced in the first.
        skip_rebalance = len(stats.months) == 1 and is_coalescing_enabled(
            batch_df.sparkSession
        )

        def append_to_layer(layer: Table, df: DataFrame, regroup: bool = True) -> None:
            batch.append_once(
                layer, df, build_timestamp_metadata(layer, stats), LOAD_TS_COL, regroup
            )

        with persisted(unseen_df, coalesce=skip_rebalance) as new_df:
            if saved_params is None:
                # Write metrics first, before the batch's own rows are stored and count as seen.
                metrics_df = compute_incremental_metrics(batch_df, new_df, rules)
                accumulate_metrics(
                    lake,
                    metrics_df,
                    clock,
                    batch.note | {VALIDATION_PARAMS_KEY: validation_params},
                )
            valid_df = with_silver_timestamp(filter_valid_rows(new_df, rules), clock)
            run_concurrently(
                lake.spark,
                partial(
                    append_to_layer, lake.silver, valid_df, regroup=not skip_rebalance
                ),
                partial(
                    append_to_layer,
                    lake.quarantine,
                    filter_invalid_rows(batch_df, rules),
                ),
            )


def start_deduplication(
    records: Table, bronze: DataFrame, settings: StreamSettings, rules: Sequence[Rule]
) -> StreamingQuery:
    """Append the stream's valid records to ``records``, deduplicated across loads.

    The target table serves as the deduplication state: each batch is compared with the month
    partitions that its transaction dates fall in.
    """

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(records):
            with persisted(batch.rows) as batch_df:
                records.append(
                    get_new_records(batch_df, records, DEFAULT_POLICY),
                    batch.note,
                    DATE_COL,
                )

    return start(
        filter_valid_rows(bronze, rules).drop(*INGESTION_COLUMNS),
        settings,
        process_batch,
    )
