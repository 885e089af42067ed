"""Ingest CSV files into bronze as they arrive, and process them through to gold."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.operators.joins import lookup
from cupel.plans.appends import persisted
from cupel.plans.bronze import append_load
from cupel.plans.gold import refresh_gold
from cupel.plans.lake import Lake
from cupel.plans.policy import DEFAULT_POLICY, Policy
from cupel.sources.csv_lines import (
    FILE,
    REJECT_REASON_COL,
    SPLIT_KEY_COLUMNS,
    DEFAULT_LINE_RULES,
    LineParsingRules,
    parse_file_path,
    with_line_positions,
    normalize_part_path,
)
from cupel.streaming.runner import MicroBatch, StreamSettings, start
from cupel.streaming.validation import require_routable_policy, route
from cupel.transactions import RECORD, RECORD_SCHEMA


def start_ingest(
    lake: Lake,
    inbox: str,
    settings: StreamSettings,
    lines: LineParsingRules = DEFAULT_LINE_RULES,
    **source_options: object,
) -> StreamingQuery:
    """Append each file under ``inbox`` to bronze exactly once, with its folder and file name.

    A file with a malformed line is rejected entirely without failing the stream; ``landed_files``
    records the status of every file. Files in the same batch share a load timestamp. Files must
    appear atomically, with all parts of a file in the same batch. ``source_options``, such as
    ``maxBytesPerTrigger``, are passed to the stream reader.
    """
    return start(
        _read_inbox_stream(lake, inbox, source_options),
        settings,
        partial(_ingest_batch, lake, lines),
    )


def start_all_stages(
    lake: Lake,
    inbox: str,
    settings: StreamSettings,
    policy: Policy = DEFAULT_POLICY,
    today: date | None = None,
    **source_options: object,
) -> StreamingQuery:
    """Ingest like ``start_ingest``, and also update silver, quarantine, dq_metrics and gold.

    Rows include their folder and file name, so duplicates are only detected within a file.
    """
    require_routable_policy(policy)

    def process_batch(batch: MicroBatch) -> None:
        _ingest_batch(lake, DEFAULT_LINE_RULES, batch)
        route(lake, replace(batch, rows=lake.bronze.last_appended()), policy, today)
        refresh_gold(lake)

    return start(
        _read_inbox_stream(lake, inbox, source_options), settings, process_batch
    )


def _read_inbox_stream(lake: Lake, inbox: str, options: dict) -> DataFrame:
    reader = lake.spark.readStream.options(**{"recursiveFileLookup": True, **options})
    return reader.text(str(inbox)).select("value", "_metadata")


def _ingest_batch(lake: Lake, rules: LineParsingRules, batch: MicroBatch) -> None:
    """Parse a batch once, record each file's status, and append the valid files to bronze."""
    if batch.is_in(lake.bronze):
        return
    parsed_df = rules.parse(with_line_positions(batch.rows), RECORD_SCHEMA)
    with persisted(
        parsed_df.withColumn("is_data", rules.is_data()).drop("line_text")
    ) as lines_df:
        with persisted(_summarize_splits(lines_df)) as splits_df:
            counts = (
                F.sum(name).alias(name) for name in ("data_lines", "malformed_lines")
            )
            batch.append_once(
                lake.landed_files,
                splits_df.groupBy(*FILE, "path", "status").agg(*counts),
            )
            accepted_df = splits_df.filter(F.col("status") == "loaded").select(
                *SPLIT_KEY_COLUMNS, *FILE, "header"
            )
            valid_df = lookup(
                lines_df.filter("is_data"), accepted_df, SPLIT_KEY_COLUMNS
            )
            records_df = valid_df.filter(~F.col("position").eqNullSafe(F.col("header")))
            append_load(lake, records_df.select(*FILE, *RECORD), batch.note)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return the ``header`` position, line counts and file ``status`` for each file split."""
    is_first_split = F.col("file_block_start") == 0

    def count_excluding_header(condition: Column) -> Column:
        return F.count_if(condition) - (
            is_first_split & F.min_by(condition, "position")
        ).cast("long")

    malformed_in_file = F.sum("malformed_lines").over(Window.partitionBy("path"))
    return (
        lines.groupBy(*SPLIT_KEY_COLUMNS)
        .agg(
            F.when(is_first_split, F.min("position")).alias("header"),
            count_excluding_header(F.col("is_data")).alias("data_lines"),
            count_excluding_header(
                F.col("is_data") & F.isnotnull(REJECT_REASON_COL)
            ).alias("malformed_lines"),
        )
        .select(
            *parse_file_path(F.col("file_path")),
            normalize_part_path(F.col("file_path")).alias("path"),
            "*",
        )
        .withColumn(
            "status", F.when(malformed_in_file > 0, "refused").otherwise("loaded")
        )
    )
