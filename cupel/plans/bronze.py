"""Bronze stage: ingest raw deliveries, tagging each load with its own load timestamp."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.plans.lake import Lake
from cupel.plans.parallel import run_concurrently
from cupel.plans.stamps import format_timestamp
from cupel.sources.csv_files import (
    MalformedCsvError,
    naming_malformed_lines,
    read_strict,
)
from cupel.sources.csv_lines import (
    LINE_KEY_COLUMNS,
    REJECT_REASON_COL,
    DEFAULT_LINE_RULES,
    LineParsingRules,
    parse_lines,
    read_lines,
    parse_lines_strict,
)
from cupel.sources.scratch import Workspace, materialize
from cupel.sources.table import StagedWrite
from cupel.transactions import LOAD_TS_COL, RECORD, RECORD_SCHEMA

logger = logging.getLogger(__name__)

# A CSV file or directory path, or a DataFrame of records. Existing load timestamps are preserved.
Delivery = str | DataFrame

LAST_LOAD_TS_KEY = "last_stamp"


class IngestionResult(NamedTuple):
    """The persisted rows of each accepted load, and the error for each rejected delivery."""

    loads: list[DataFrame]
    refused: dict[str, MalformedCsvError]


def ingest(lake: Lake, path: str, **csv_options: object) -> DataFrame:
    """Ingest a CSV file or directory as a single load and return the appended rows.

    Any malformed line raises ``MalformedCsvError`` and leaves bronze unchanged.
    """
    with naming_malformed_lines(path):
        return append_load(
            lake, read_strict(lake.spark, path, RECORD_SCHEMA, **csv_options)
        )


def ingest_all(
    lake: Lake,
    deliveries: Sequence[Delivery],
    lines: LineParsingRules = DEFAULT_LINE_RULES,
    note: dict | None = None,
    **csv_options: object,
) -> IngestionResult:
    """Ingest each delivery as a separate load, skipping malformed deliveries.

    Loads are staged concurrently and committed atomically, so any other failure leaves bronze
    unchanged and the call is safe to retry. Non-default parsing rules in ``lines`` require a
    second pass over the files and cannot be combined with ``csv_options``.
    """
    if lines != DEFAULT_LINE_RULES and csv_options:
        raise ValueError("options for the CSV reader go with the usual line rules only")

    def try_stage(
        delivery: Delivery, load_ts: datetime
    ) -> StagedWrite | MalformedCsvError:
        if isinstance(delivery, DataFrame):
            return _stage(lake, delivery, load_ts)
        try:
            with Workspace(lake.spark, "lines") as workspace, naming_malformed_lines(
                delivery
            ):
                if lines == DEFAULT_LINE_RULES:
                    records_df = read_strict(
                        lake.spark, delivery, RECORD_SCHEMA, **csv_options
                    )
                else:
                    lines_df = read_lines(lake.spark, delivery, workspace)
                    records_df = parse_lines_strict(lines_df, RECORD_SCHEMA, lines)
                return _stage(lake, records_df, load_ts)
        except MalformedCsvError as error:
            logger.warning("refused %s: it holds a malformed line", delivery)
            return error

    timestamps = _next_load_timestamps(lake, len(deliveries))
    jobs = (partial(try_stage, *args) for args in zip(deliveries, timestamps))
    results = list(zip(deliveries, run_concurrently(lake.spark, *jobs)))
    accepted = [result for _, result in results if isinstance(result, StagedWrite)]
    rejected = {
        str(path): error
        for path, error in results
        if not isinstance(error, StagedWrite)
    }
    if accepted:
        lake.bronze.append_staged(
            accepted,
            {LAST_LOAD_TS_KEY: format_timestamp(timestamps[-1]), **(note or {})},
        )
    return IngestionResult(
        list(map(lake.bronze.last_appended, range(len(accepted)))), rejected
    )


def append_load(
    lake: Lake, records_df: DataFrame, note: dict | None = None
) -> DataFrame:
    """Append ``records_df`` to bronze as one timestamped load and return the persisted rows."""
    (load_ts,) = _next_load_timestamps(lake, 1)
    staged_write = _stage(lake, records_df, load_ts)
    lake.bronze.append_staged(
        [staged_write], {LAST_LOAD_TS_KEY: format_timestamp(load_ts), **(note or {})}
    )
    return lake.bronze.last_appended()


def salvage(
    lake: Lake, lines: DataFrame, rules: LineParsingRules = DEFAULT_LINE_RULES
) -> DataFrame:
    """Ingest well-formed ``lines`` and record the rest with their text, location and reject reason.

    Returns the parse result for every data line.
    """
    parsed_df = materialize(parse_lines(lines, RECORD_SCHEMA, rules), "parsed-lines")
    is_rejected = F.col(REJECT_REASON_COL).isNotNull()
    rejected_df = parsed_df.filter(is_rejected).select(
        *LINE_KEY_COLUMNS, "line_text", REJECT_REASON_COL
    )
    # Write bronze last so that retrying an interrupted call cannot duplicate a load.
    lake.rejected_lines.append(
        rejected_df.withColumn("rejected_ts", F.current_timestamp())
    )
    append_load(lake, parsed_df.filter(~is_rejected).select(*RECORD))
    return parsed_df.drop("line_text")


def read_bronze_or_empty(lake: Lake) -> DataFrame:
    """Read bronze, or return an empty DataFrame with its schema if no load has been accepted yet."""
    if lake.bronze.exists():
        return lake.bronze.read()
    empty_df = lake.spark.createDataFrame([], RECORD_SCHEMA)
    return empty_df.withColumn(LOAD_TS_COL, F.lit(None).cast("timestamp"))


def _stage(lake: Lake, df: DataFrame, load_ts: datetime) -> StagedWrite:
    has_load_ts = LOAD_TS_COL in df.columns
    return lake.bronze.stage(
        df if has_load_ts else df.withColumn(LOAD_TS_COL, F.lit(load_ts))
    )


def _next_load_timestamps(lake: Lake, count: int) -> list[datetime]:
    """Return ``count`` strictly increasing load timestamps, starting at the current time.

    If the system clock has moved backwards, start just after the last load instead, because
    downstream jobs rely on monotonically increasing timestamps.
    """
    step, start_ts = timedelta(microseconds=1), datetime.now(timezone.utc)
    if last_load_ts := lake.bronze.note.get(LAST_LOAD_TS_KEY):
        start_ts = max(start_ts, datetime.fromisoformat(last_load_ts) + step)
    return [start_ts + step * i for i in range(count)]
