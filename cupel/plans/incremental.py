"""Incremental jobs that process new loads without rebuilding a table from all of bronze.

Every job is idempotent and restartable. Jobs that track bronze load timestamps keep a watermark
in the target table's metadata, committed atomically with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.clock import RunClock
from cupel.operators.duplicates import get_latest_versions
from cupel.operators.joins import lookup
from cupel.operators.metrics import quality_metrics
from cupel.operators.revenue import daily_revenue, find_restated_days
from cupel.operators.rules import Rule
from cupel.operators.validation import (
    deduplicate_valid_rows,
    filter_invalid_rows,
    filter_valid_rows,
)
from cupel.plans.appends import upsert_totals, get_watermark, persisted, filter_new_rows
from cupel.plans.lake import Lake
from cupel.plans.parallel import run_concurrently
from cupel.plans.policy import DEFAULT_POLICY, VALIDATION_PARAMS_KEY, Policy
from cupel.plans.silver import accumulate_metrics, with_silver_timestamp
from cupel.plans.stamps import timestamp_literal, format_collected_timestamp
from cupel.sources.scratch import materialize
from cupel.sources.table import Table, month_key
from cupel.transactions import (
    INGESTION_COLUMNS,
    DATE_COL,
    ID_COL,
    LOAD_TS_COL,
    SENTIMENT_COL,
)

WATERMARK_KEY = "processed_through"
PROCESSED_ROWS_KEY = "processed_rows"
PROCESSED_VERSION_KEY = "processed_version"


class LateLoadError(ValueError):
    """Raised when a load's timestamp is at or before the watermark, so it would be skipped."""


def merge_new_records(
    lake: Lake,
    clock: RunClock,
    policy: Policy = DEFAULT_POLICY,
    bronze: DataFrame | None = None,
) -> None:
    """Validate unprocessed loads and merge them into silver, quarantine and dq_metrics.

    Each valid record is inserted into silver once, with its earliest load timestamp, so a
    redelivered file never double-counts revenue. Silver is partitioned by purchase month, and only
    the partitions matching the new rows are scanned for duplicates.

    The source is the lake's bronze layer, unless ``bronze`` supplies the full history from external
    storage. Loads must arrive complete and in order. For the lake's own layer, only files added
    since the last merge are read, unless the layer has been rewritten.
    """
    if policy.max_invalid_share is not None:
        raise ValueError("a merge cannot hold back loads; use a full run")
    bronze_version = None
    if bronze is None:
        bronze_version = lake.bronze.version
        bronze = lake.bronze.read()

    def merge(
        targets: list[Table],
        source_df: DataFrame,
        progress: dict,
        resume_params: dict | None,
    ) -> None:
        loads_df = _filter_loads_in_range(
            source_df, get_merge_watermark(targets[0]), progress[WATERMARK_KEY]
        )
        context = policy.judge(lake, loads_df, clock, resume_params)
        df = context.rows
        rules = context.rules
        metadata = progress | {VALIDATION_PARAMS_KEY: context.terms}

        def write_layer(layer: Table) -> None:
            if layer is lake.silver:
                new_df = get_new_records(filter_valid_rows(df, rules), layer, policy)
                layer.append(
                    with_silver_timestamp(new_df, context.clock),
                    metadata,
                    by_month_of=DATE_COL,
                )
            elif layer is lake.quarantine:
                layer.append(filter_invalid_rows(df, rules), metadata)
            else:
                # Duplicates are counted within a load, so the counts are additive across merges.
                ignored_columns = {SENTIMENT_COL, *policy.ignore} - {LOAD_TS_COL}
                accumulate_metrics(
                    lake,
                    quality_metrics(df, rules, list(ignored_columns)),
                    context.clock,
                    metadata,
                )

        run_concurrently(
            lake.spark, *(partial(write_layer, layer) for layer in targets)
        )

    layers = [lake.silver, lake.quarantine, lake.dq_metrics]
    latest_layer = max(layers, key=lambda layer: get_merge_watermark(layer) or "")
    if lagging_layers := [
        layer
        for layer in layers
        if get_merge_watermark(layer) != get_merge_watermark(latest_layer)
    ]:
        keys = (WATERMARK_KEY, PROCESSED_ROWS_KEY, PROCESSED_VERSION_KEY)
        merge(
            lagging_layers,
            bronze,
            {key: latest_layer.note.get(key) for key in keys},
            latest_layer.note[VALIDATION_PARAMS_KEY],
        )
    pending_df, skipped_rows = bronze, 0
    if (
        bronze_version
        and get_merge_watermark(latest_layer)
        and (merged_version := latest_layer.note.get(PROCESSED_VERSION_KEY))
    ):
        if merged_version == bronze_version:
            return
        if (appended_df := lake.bronze.appended_since(merged_version)) is not None:
            pending_df = appended_df
            skipped_rows = latest_layer.note[PROCESSED_ROWS_KEY]
    # A load committed during file listing may or may not be included, so record the version only if unchanged.
    listed_version = bronze_version if bronze_version == lake.bronze.version else None
    progress = _build_watermark_metadata(pending_df, latest_layer, skipped_rows) | {
        PROCESSED_VERSION_KEY: listed_version
    }
    if progress[WATERMARK_KEY] != get_merge_watermark(latest_layer) or not all(
        map(Table.exists, layers)
    ):
        merge(layers, pending_df, progress, None)


def upsert_latest(table: Table, increment_df: DataFrame, rules: Sequence[Rule]) -> None:
    """Upsert the latest valid row for each transaction ID into ``table``, by load timestamp.

    Increments may arrive out of order or more than once. Rows are partitioned by load month. A
    narrow index table maps each ID hash to every month it has been written to, so only those
    partitions are read and rewritten. A stale entry or hash collision only causes an extra rewrite.
    """
    month_index = Table(table.spark, f"{table.path}_months", table.file_format)
    with persisted(
        get_latest_versions(
            filter_valid_rows(increment_df, rules), [ID_COL], LOAD_TS_COL
        )
    ) as updates_df:
        index_entries_df = updates_df.select(
            F.xxhash64(ID_COL).alias("key"),
            month_key(updates_df, LOAD_TS_COL).alias("month"),
        )
        merged_df, affected_partitions = updates_df, []
        if table.exists():
            matched_df = lookup(
                month_index.read(), index_entries_df.select("key"), ["key"], "left_semi"
            )
            months = [
                month for (month,) in matched_df.select("month").distinct().collect()
            ]
            affected_partitions = table.parts_for(LOAD_TS_COL, months)
        if affected_partitions:
            combined_df = updates_df.unionByName(
                table.read(affected_partitions), allowMissingColumns=True
            )
            merged_df = get_latest_versions(combined_df, [ID_COL], LOAD_TS_COL)
        # Write the index first so that it covers every stored row even if the job is interrupted.
        month_index.append(index_entries_df)
        table.replace(affected_partitions, merged_df, by_month_of=LOAD_TS_COL)


def refresh_daily_revenue(
    report: Table, bronze: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Merge unprocessed ``bronze`` loads into ``report`` and return the added or restated days.

    Deduplication is per load, so revenue is additive and earlier loads are not reprocessed.
    """
    watermark = get_merge_watermark(report)
    progress = _build_watermark_metadata(bronze, report)
    new_revenue_df = daily_revenue(
        deduplicate_valid_rows(
            _filter_loads_in_range(bronze, watermark, progress[WATERMARK_KEY]), rules
        )
    )
    previous_df = (
        materialize(report.read(), "revenue")
        if report.exists()
        else new_revenue_df.limit(0)
    )
    if progress[WATERMARK_KEY] != watermark or not report.exists():
        upsert_totals(report, new_revenue_df, [DATE_COL], progress)
    return find_restated_days(previous_df, report.read())


def get_new_records(df: DataFrame, silver: Table, policy: Policy) -> DataFrame:
    """Return the earliest occurrence of each record in ``df`` that is not already in ``silver``."""
    ignored_columns = [*INGESTION_COLUMNS, SENTIMENT_COL, *policy.ignore]
    return filter_new_rows(df, [silver], DATE_COL, ID_COL, ignored_columns)


def get_merge_watermark(table: Table) -> str | None:
    """Return the last load timestamp merged into ``table``. Raises if another job populated it."""
    return get_watermark(table, WATERMARK_KEY)


def require_loads_after_watermark(loads_df: DataFrame, table: Table) -> None:
    """Raise ``LateLoadError`` if ``loads_df`` has rows at or before the watermark of ``table``."""
    if watermark := get_merge_watermark(table):
        if not _filter_loads_in_range(loads_df, None, watermark).isEmpty():
            raise LateLoadError(
                f"{table.path} already holds the loads up to {watermark}"
            )


def _filter_loads_in_range(
    bronze: DataFrame, start_ts: str | None, end_ts: str | None = None
) -> DataFrame:
    """Return rows with a load timestamp in ``(start_ts, end_ts]``.

    Spark can rarely prune files by timestamp, so expect a full scan of ``bronze``.
    """
    if start_ts:
        bronze = bronze.filter(F.col(LOAD_TS_COL) > timestamp_literal(start_ts, bronze))
    return (
        bronze.filter(F.col(LOAD_TS_COL) <= timestamp_literal(end_ts, bronze))
        if end_ts
        else bronze
    )


def _build_watermark_metadata(
    bronze: DataFrame, table: Table, skipped_rows: int = 0
) -> dict:
    """Return the watermark and row count for ``table`` after ``bronze`` is processed.

    The count includes ``skipped_rows``, the previously processed rows omitted from ``bronze``.
    """
    watermark = get_merge_watermark(table)
    is_new = (
        F.col(LOAD_TS_COL) > timestamp_literal(watermark, bronze)
        if watermark
        else F.lit(True)
    )
    latest_ts, new_count, total_count = bronze.agg(
        F.max(F.when(is_new, F.col(LOAD_TS_COL))),
        F.count_if(is_new),
        F.count("*") + skipped_rows,
    ).first()
    if total_count - new_count > table.note.get(PROCESSED_ROWS_KEY, 0):
        raise LateLoadError(
            f"bronze has new rows stamped up to {watermark}; rebuild {table.path}"
        )
    return {
        WATERMARK_KEY: (
            format_collected_timestamp(latest_ts, bronze) if latest_ts else watermark
        ),
        PROCESSED_ROWS_KEY: total_count,
    }
