"""Scratch space on shared storage, where intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from cupel.settings import overridden
from cupel.sources.files import HadoopFileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Without this, Spark keeps a completed write's shuffle files until garbage collection runs.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the ``spark.checkpoint.dir`` directory."""
    return f"{_get_scratch_root(spark).rstrip('/')}/cupel-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once, write them to scratch space and read them back.

    This truncates the lineage and lets Spark choose later join strategies from actual file sizes.
    """
    return write_and_reread(rows, new_scratch_path(rows.sparkSession, purpose))


def write_and_reread(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    """Write ``rows`` as Parquet to a ``folder`` that does not exist yet, and read them back."""
    spark = rows.sparkSession
    with overridden(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


class Workspace:
    """A context manager that holds one job's intermediate tables and deletes them on exit.

    The job's result must not depend on these tables, so pass it through ``materialize`` first.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self._folders: list[str] = []
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            HadoopFileSystem(self._spark, folder).remove(folder)

    def folder(self) -> str:
        """Return a unique scratch path owned by this workspace."""
        folder = new_scratch_path(self._spark, self._purpose)
        self._folders.append(folder)
        return folder

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` as an intermediate table scoped to this workspace."""
        folder = self.folder()
        stored_df = write_and_reread(rows, folder, **options)
        self._tables.append((stored_df, folder))
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the given results of ``store`` without waiting for the workspace to exit."""
        for stored_df, folder in self._tables:
            if any(stored_df is df for df in dfs):
                HadoopFileSystem(self._spark, folder).remove(folder)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="cupel-")
