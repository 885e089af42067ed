"""Incremental write helpers shared by merge and streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.operators.duplicates import deduplicate, get_new_rows
from cupel.operators.joins import can_broadcast
from cupel.operators.validation import FAILURE_REASON_COL
from cupel.plans.stamps import timestamp_literal, format_collected_timestamp
from cupel.settings import overridden
from cupel.sources.table import Table, month_key
from cupel.transactions import LOAD_TS_COL, SILVER_TS_COL

MAX_TIMESTAMP_KEY = "stamped_through"

# Without this, Spark keeps every shuffle partition of a cached result, however small.
COALESCE_CACHED_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class TableOwnershipError(RuntimeError):
    """Raised when a job targets a table populated by another job, which would duplicate rows."""


class BatchStats(NamedTuple):
    """A batch's month keys, row count, and min and max load timestamps ("" if missing)."""

    months: list[int]
    rows: int
    first: str
    last: str

    def follows(self, tables: Sequence[Table]) -> bool:
        """Return whether table metadata shows that all rows in ``tables`` predate this batch."""
        return all(
            max_ts is not None and max_ts < self.first
            for max_ts in map(_get_recorded_max_timestamp, tables)
        )


def get_watermark(table: Table, key: str) -> str | int | None:
    """Return the watermark stored under ``key`` in the table metadata, or None on the first run."""
    if table.exists() and key not in table.note:
        raise TableOwnershipError(
            f"{table.path} was filled by another job; reset it or use another"
        )
    return table.note.get(key)


@contextmanager
def persisted(rows: DataFrame, coalesce: bool = False) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block so that it is computed only once.

    With ``coalesce``, small shuffle partitions are coalesced as they would be without caching.
    """
    with overridden(rows.sparkSession, COALESCE_CACHED_CONF if coalesce else {}):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_coalescing_enabled(spark: SparkSession) -> bool:
    """Return whether adaptive coalescing of shuffle partitions is enabled for the session."""
    return (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    )


def compute_batch_stats(rows: DataFrame, date_col: str) -> BatchStats:
    """Compute batch stats in one scan. Timestamps are set only if ``date_col`` is ``LOAD_TS_COL``."""
    timestamp_aggs = (
        [F.min(LOAD_TS_COL), F.max(LOAD_TS_COL)] if date_col == LOAD_TS_COL else []
    )
    by_month = rows.groupBy(month_key(rows, date_col).alias("key"))
    monthly_stats = by_month.agg(F.count("*").alias("rows"), *timestamp_aggs).collect()
    timestamps = [
        format_collected_timestamp(ts, rows) if ts else ""
        for month in monthly_stats
        for ts in month[2:]
    ]
    return BatchStats(
        months=[month.key for month in monthly_stats],
        rows=sum(month.rows for month in monthly_stats),
        first=min(timestamps, default=""),
        last=max(timestamps, default=""),
    )


def build_timestamp_metadata(table: Table, batch_stats: BatchStats) -> dict:
    """Build max timestamp metadata for the next append, so later loads can skip scanning ``table``."""
    max_ts = _get_recorded_max_timestamp(table)
    if max_ts is None:
        max_ts = compute_batch_stats(table.read(), LOAD_TS_COL).last
    return {
        MAX_TIMESTAMP_KEY: {
            "version": table.version + 1,
            "stamp": max(max_ts, batch_stats.last),
        }
    }


def filter_new_rows(
    rows: DataFrame,
    tables: Sequence[Table],
    date_col: str,
    key_col: str,
    ignore_cols: Sequence[str] = (),
    batch_stats: BatchStats | None = None,
) -> DataFrame:
    """Deduplicate ``rows`` within the batch and against the full history of ``tables``.

    Duplicates share the date or timestamp in ``date_col``, so tables partitioned by it are pruned
    to the batch's months. They also share ``key_col``, so if the batch's key hashes are small enough
    to broadcast, only existing rows with a matching hash are shuffled. Nothing is read if the batch
    is newer than the timestamp from ``build_timestamp_metadata`` for every table. Pass
    ``batch_stats`` to avoid recomputing them.
    """
    tables = [table for table in tables if table.exists()]
    if tables and batch_stats is None:
        batch_stats = compute_batch_stats(rows, date_col)
    if not tables or not batch_stats.rows:
        return deduplicate(rows, ignore_cols)
    table_dfs = (
        table.read(table.parts_for(date_col, batch_stats.months)) for table in tables
    )
    existing_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )
    existing_df = existing_df.drop(SILVER_TS_COL, FAILURE_REASON_COL)
    if batch_stats.follows(tables):
        # limit(0) lets Spark optimize away the scans and the broadcast join below.
        existing_df = existing_df.limit(0)
    elif batch_stats.first:
        min_ts, max_ts = (
            timestamp_literal(ts, rows) for ts in (batch_stats.first, batch_stats.last)
        )
        existing_df = existing_df.filter(F.col(LOAD_TS_COL).between(min_ts, max_ts))
    key_hashes = rows.select(F.xxhash64(key_col).alias("_wanted"))
    if can_broadcast(key_hashes, batch_stats.rows):
        existing_df = existing_df.join(
            F.broadcast(key_hashes), F.xxhash64(key_col) == F.col("_wanted"), "semi"
        )
    return get_new_rows(rows, existing_df, ignore_cols)


def merge_totals(
    totals_table: Table, increment_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Combine ``increment_df`` with the stored totals, summing its non-key columns by ``keys``."""
    combined_df = (
        increment_df.unionByName(totals_table.read().select(increment_df.columns))
        if totals_table.exists()
        else increment_df
    )
    sums = [
        F.sum(measure.name).cast(measure.dataType).alias(measure.name)
        for measure in increment_df.schema
        if measure.name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*sums)


def upsert_totals(
    totals_table: Table, increment_df: DataFrame, keys: Sequence[str], metadata: dict
) -> DataFrame:
    """Overwrite ``totals_table`` with the result of ``merge_totals`` and return the new totals."""
    return totals_table.overwrite(
        merge_totals(totals_table, increment_df, keys), metadata
    )


def _get_recorded_max_timestamp(table: Table) -> str | None:
    """Return an upper bound on the table's load timestamps, or None if its last write recorded none."""
    if not table.exists():
        return ""
    metadata = table.note.get(MAX_TIMESTAMP_KEY, {})
    return metadata["stamp"] if metadata.get("version") == table.version else None
