"""Spark configuration used by the library, and a session builder for standalone jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigurableLimit(NamedTuple):
    """An integer limit that can be overridden by setting ``key`` in the session config."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum uncompressed size of a lookup table that is broadcast.
MAX_BROADCAST_BYTES = ConfigurableLimit(
    "spark.cupel.maxBroadcastBytes", 64 * 1024 * 1024
)

# A join key with more rows than this is treated as skewed and spread over several tasks.
MAX_ROWS_PER_KEY = ConfigurableLimit("spark.cupel.maxRowsPerKey", 100_000)

# Jobs run many short queries, so these reduce the per-query planning and codegen overhead.
SESSION_DEFAULTS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def session_builder(app_name: str = "cupel") -> SparkSession.Builder:
    """Return a builder with ``SESSION_DEFAULTS``. Master and resources are left to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_DEFAULTS)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` to the session within a ``with`` block, then restore the previous values."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if previous_values[key] != value
    ]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if previous_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_values[key])
