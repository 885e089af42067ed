"""Replay stored data through a streaming job in batches, for backfills or restart testing.

The job is restarted for each batch and stops once it has caught up, as it would under a scheduler.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cupel.plans.stamps import (
    timestamp_literal,
    get_load_timestamp_range,
    format_timestamp,
)
from cupel.sources.csv_files import export
from cupel.sources.csv_lines import write_files
from cupel.sources.files import HadoopFileSystem
from cupel.sources.scratch import Workspace
from cupel.streaming.runner import StreamSettings
from cupel.transactions import LOAD_TS_COL

BYTES_PER_PARTITION = 64 * 1024 * 1024


def replay_loads(
    bronze_df: DataFrame,
    start_query: Callable[[DataFrame, StreamSettings], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay ``bronze_df`` through a job in load order, split into equal time intervals."""
    spark = bronze_df.sparkSession

    def start_from_inbox(inbox: str, settings: StreamSettings) -> StreamingQuery:
        reader = spark.readStream.schema(bronze_df.schema)
        return start_query(reader.parquet(inbox, recursiveFileLookup=True), settings)

    with Workspace(spark, "replay") as workspace:
        work_dir = workspace.folder()
        if ts_range := get_load_timestamp_range(bronze_df):
            batched_df = bronze_df.withColumn(
                "wave", _assign_batch_by_timestamp(bronze_df, ts_range, num_batches)
            )
            batched_df.write.parquet(f"{work_dir}/waiting", partitionBy="wave")
        else:
            # Write an empty file so that the job still runs and creates its tables.
            bronze_df.write.parquet(f"{work_dir}/waiting/wave=0")
        _deliver_batches(
            spark,
            work_dir,
            [[f"wave={i}"] for i in range(num_batches)],
            start_from_inbox,
        )


def replay_files(
    lines: DataFrame,
    schema: StructType,
    start_query: Callable[[str, StreamSettings], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Deliver the files in ``lines`` to a job's inbox, hashing each whole file to one batch."""
    spark = lines.sparkSession
    with Workspace(spark, "replay") as workspace:
        work_dir = workspace.folder()
        batches: list[list[str]] = [[] for _ in range(num_batches)]
        for path in write_files(lines, f"{work_dir}/waiting", schema):
            folder = path.rpartition("/")[2]
            for part in HadoopFileSystem(spark, path).names(path):
                file_key = f"{folder}/{part.partition('-')[2]}"
                batches[zlib.crc32(file_key.encode()) % num_batches].append(
                    f"{folder}/{part}"
                )
        if not any(batches):
            # Write a header-only file so that the job still runs and creates its tables.
            export(spark.createDataFrame([], schema), f"{work_dir}/waiting/empty")
            batches = [["empty"]]
        _deliver_batches(spark, work_dir, batches, start_query)


def _deliver_batches(
    spark: SparkSession,
    work_dir: str,
    batches: Sequence[Sequence[str]],
    start_query: Callable[[str, StreamSettings], StreamingQuery],
) -> None:
    """Move each batch from ``waiting`` to ``inbox`` and run the job until it has caught up."""
    fs = HadoopFileSystem(spark, work_dir)
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(parallelism, fs.size(work_dir) // BYTES_PER_PARTITION)
    settings = StreamSettings(f"{work_dir}/checkpoint", partitions=num_partitions)
    for folders in batches:
        moved = [
            fs.move(f"{work_dir}/waiting/{name}", f"{work_dir}/inbox/{name}")
            for name in folders
        ]
        if any(moved):
            start_query(f"{work_dir}/inbox", settings).awaitTermination()


def _assign_batch_by_timestamp(
    bronze_df: DataFrame, ts_range: tuple[str, str], num_batches: int
) -> Column:
    (min_ts, max_ts), batch_index = map(datetime.fromisoformat, ts_range), F.lit(0)
    for i in range(1, num_batches):
        cutoff = timestamp_literal(
            format_timestamp(min_ts + (max_ts - min_ts) * i / num_batches), bronze_df
        )
        batch_index = F.when(F.col(LOAD_TS_COL) > cutoff, i).otherwise(batch_index)
    return batch_index
