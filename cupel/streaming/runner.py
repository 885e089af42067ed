"""Helpers for starting streaming queries and writing micro-batches to tables exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.plans.appends import get_watermark
from cupel.settings import overridden
from cupel.sources.table import Table


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and shuffle settings for a streaming query.

    ``checkpoint`` is a directory on shared storage; restarting with the same one resumes the query.
    With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; otherwise it stops
    after processing all available data. ``partitions`` defaults to the session's number of shuffle
    partitions.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch. After a failure, Spark replays the same rows with the same batch ID."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def note(self) -> dict:
        """The progress metadata to commit together with this batch's output."""
        return {f"stream:{self.stream_id}": self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch is committed to ``table``. Raise if another job populated it."""
        last_batch_id = get_watermark(table, f"stream:{self.stream_id}")
        return last_batch_id is not None and last_batch_id >= self.number

    def append_once(
        self,
        table: Table,
        df: DataFrame,
        metadata: dict | None = None,
        by_month_of: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Append ``df`` unless an earlier attempt already committed this batch to ``table``."""
        if not self.is_in(table):
            table.append(df, self.note | (metadata or {}), by_month_of, regroup)


def start(
    stream: DataFrame, settings: StreamSettings, write: Callable[[MicroBatch], None]
) -> StreamingQuery:
    """Start a query that calls ``write`` per batch. It must skip tables where ``is_in`` is true."""
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write(
            MicroBatch(
                batch_df,
                batch_id,
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            )
        )

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    shuffle_conf = {"spark.sql.shuffle.partitions": str(settings.partitions)}
    # The query copies the session config on start, so the override can be reverted immediately.
    with overridden(spark, shuffle_conf if settings.partitions else {}):
        return writer.start(checkpointLocation=settings.checkpoint)
