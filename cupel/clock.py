"""A fixed run timestamp and run date, shared by all outputs of a run."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class RunClock:
    """A run's start time and the cutoff date used to detect future dates.

    Spark re-evaluates ``current_date()`` for every write, so a run that crosses midnight could
    write the same row to both silver and quarantine. Jobs take a fixed clock instead.
    """

    started: datetime
    today: date

    @classmethod
    def now(cls, spark: SparkSession, today: date | None = None) -> RunClock:
        """Create a clock. ``today`` defaults to the current date in the session time zone."""
        return cls(
            datetime.now(timezone.utc),
            today or spark.sql("SELECT current_date()").first()[0],
        )

    @classmethod
    def from_note(cls, metadata: dict) -> RunClock:
        return cls(
            datetime.fromisoformat(metadata["started"]),
            date.fromisoformat(metadata["today"]),
        )

    def as_note(self) -> dict:
        """Serialize the clock as table metadata, so a restarted run can reuse it."""
        return {"started": self.started.isoformat(), "today": self.today.isoformat()}
