"""Serialize load timestamps as chronologically sortable strings for table watermarks."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from cupel.transactions import LOAD_TS_COL


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.isoformat(timespec="microseconds")


def format_collected_timestamp(timestamp: datetime, df: DataFrame) -> str:
    """Format a load timestamp collected from ``df``, in UTC if the column is time zone aware."""
    is_tz_aware = isinstance(df.schema[LOAD_TS_COL].dataType, TimestampType)
    return format_timestamp(
        timestamp.astimezone(timezone.utc) if is_tz_aware else timestamp
    )


def get_load_timestamp_range(df: DataFrame) -> tuple[str, str] | None:
    """Return the earliest and latest load timestamps in ``df``, or None if it is empty."""
    min_ts, max_ts = df.agg(F.min(LOAD_TS_COL), F.max(LOAD_TS_COL)).first()
    return (
        None
        if min_ts is None
        else (
            format_collected_timestamp(min_ts, df),
            format_collected_timestamp(max_ts, df),
        )
    )


def timestamp_literal(timestamp_str: str, df: DataFrame) -> Column:
    """Return a literal cast to the load timestamp type of ``df``, with or without a time zone."""
    return F.lit(timestamp_str).cast(df.schema[LOAD_TS_COL].dataType)
