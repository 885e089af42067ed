"""Crash-safe tables stored as plain directories of Parquet or ORC files.

Spark's overwrite mode deletes the old files before writing the new ones, and its append mode
accepts conflicting column types. Writes are therefore staged next to the table, and only complete
files are moved in::

    silver/*.parquet             current data only, readable by any engine
    _silver/state/7.json         the schema, writer metadata and file moves of commit 7
    _silver/staged/              in-progress or failed writes
    _silver/replaced/7/          the files that commit 7 removed from the table

A write is committed once its state file exists. If its file moves are interrupted, the next job to
open the table completes them. Concurrent writers are not supported.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType, TimestampType

from cupel.functions.columns import column
from cupel.sources.files import HadoopFileSystem

# Partition column, giving directories such as ``month_key=202503``. Null dates go to partition 0.
MONTH_KEY_COL = "month_key"

# Relative path that selects the whole table, as opposed to a month partition or a single file.
UNPARTITIONED = ""

# File name prefix that identifies the data files written by this process.
OWN_FILES = f"part-{uuid.uuid4().hex[:16]}"

# How long a reader waits for a writer to finish moving files before assuming it has crashed.
WRITER_GRACE_SECONDS = 3.0


class SchemaConflictError(ValueError):
    """Raised when a write's schema is incompatible with the table schema."""


class MissingTableError(FileNotFoundError):
    """Raised when the table has not been written yet."""


@dataclass(frozen=True)
class TableState:
    """Table state after a commit that swapped the ``replaced`` paths for the ``staged`` writes.

    ``note`` holds writer metadata, such as the last load merged. It is committed atomically with
    the data, so jobs can restart without reprocessing.
    """

    file_format: str
    version: int = 0
    schema: dict | None = None
    by_month_of: str | None = None
    note: dict = field(default_factory=dict)
    staged: Sequence[str] = ()
    replaced: Sequence[str] = ()


class StagedWrite(NamedTuple):
    """Data that has been written to staging but is not yet visible to readers."""

    name: str
    schema: StructType


class Table:
    """A file-based table at ``path``. ``file_format`` is ignored if the table already exists."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = str(path).rstrip("/")
        parent, separator, name = self.path.rpartition("/")
        self._beside = f"{parent}{separator}_{name}"
        self.state_folder = f"{self._beside}/state"
        self._format_if_new = file_format
        self._files = HadoopFileSystem(spark, self.path)
        self._state = TableState(file_format)

    @property
    def state(self) -> TableState:
        """The latest state, found by exponential search. Its version is 0 before any commit."""
        version, step = self._state.version, 1
        while step:
            if self._files.exists(self._state_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._state.version:
            deadline = time.monotonic() + WRITER_GRACE_SECONDS
            while (
                not self._files.exists(self._done_mark(version))
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
            self._settle(TableState(**self._files.read_json(self._state_file(version))))
        return self._state

    @property
    def version(self) -> int:
        return self.state.version

    @property
    def file_format(self) -> str:
        return self._state.file_format if self.exists() else self._format_if_new

    @property
    def note(self) -> dict:
        return self.state.note

    @property
    def schema(self) -> StructType:
        if not self.exists():
            raise MissingTableError(f"no table is stored at {self.path}")
        return StructType.fromJson(self._state.schema)

    def exists(self) -> bool:
        return self.state.schema is not None

    def read(
        self, subpaths: Sequence[str] = (UNPARTITIONED,), **options: str
    ) -> DataFrame:
        """Read the current files in ``subpaths``. The result is invalid once they are replaced."""
        paths = [f"{self.path}/{subpath}" for subpath in subpaths]
        df = self.spark.read.load(
            paths,
            self.file_format,
            self._stored_schema(),
            basePath=self.path,
            **options,
        )
        return df.drop(MONTH_KEY_COL)

    def stream(self, **options: str) -> DataFrame:
        """Stream the existing rows and all later appends. Rewritten rows are emitted again."""
        df = self.spark.readStream.load(
            self.path, self.file_format, self._stored_schema(), **options
        )
        return df.drop(MONTH_KEY_COL)

    def last_appended(self, stage_index: int | str = "*") -> DataFrame | None:
        """Read the latest commit, or one of its staged writes; None if it was not append-only."""
        if self.state.replaced:
            return None
        return self.read(
            pathGlobFilter=f"{_build_file_prefix(self._state.version, stage_index)}*"
        )

    def appended_since(self, version: int) -> DataFrame | None:
        """Read the rows committed after ``version``; None if any commit was not append-only."""
        versions = range(version + 1, self.version + 1)
        if any(
            self._files.read_json(self._state_file(v))["replaced"] for v in versions
        ):
            return None
        prefixes = ",".join(_build_file_prefix(v, "*") for v in versions)
        return (
            self.read(pathGlobFilter=f"{{{prefixes}}}*") if versions else self.read([])
        )

    def parts_for(self, date_col: str, months: Iterable[int]) -> list[str]:
        """Return partitions for ``months``, or the whole table if not partitioned by ``date_col``."""
        if self.state.by_month_of != date_col:
            return [UNPARTITIONED]
        partitions = {f"{MONTH_KEY_COL}={month}" for month in months}
        return sorted(partitions.intersection(self._files.names(self.path)))

    def files_with(self, filter_fn: Callable[[DataFrame], DataFrame]) -> list[str]:
        """Return the files that contain at least one row selected by ``filter_fn``."""
        subpath = F.regexp_extract(
            "_metadata.file_path", rf"({MONTH_KEY_COL}=[^/]*/)?[^/]*$", 0
        )
        files_df = (
            filter_fn(self.read().withColumn("_file", subpath))
            .select("_file")
            .distinct()
        )
        return sorted(file for (file,) in files_df.collect())

    def stage(self, rows: DataFrame) -> StagedWrite:
        """Stage ``rows`` for a later ``append_staged``. Safe to call from multiple threads."""
        return self._stage(rows, self._widened(rows.schema), self.state.by_month_of)

    def append_staged(
        self, staged: Sequence[StagedWrite], metadata: dict | None = None
    ) -> None:
        """Append all ``staged`` writes in a single commit."""
        schema = self._widened(*(write.schema for write in staged))
        self._publish(
            schema, staged, self.note | (metadata or {}), [], self._state.by_month_of
        )

    def append(
        self,
        rows: DataFrame,
        metadata: dict | None = None,
        by_month_of: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Append ``rows``. ``by_month_of`` is the date or timestamp column to partition a new table by.

        Columns are matched by name. New columns are added to the schema and read as null for
        existing rows. Type conflicts raise before anything is written. For partitioned tables,
        ``regroup`` rebalances the rows by month to avoid small files; disable it to skip the
        shuffle when the input covers a single month and its partitions are already well sized.
        """
        self.replace([], rows, metadata, by_month_of, regroup)

    def replace(
        self,
        subpaths: Sequence[str],
        rows: DataFrame,
        metadata: dict | None = None,
        by_month_of: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Append ``rows`` and remove ``subpaths`` in one commit, leaving other files untouched."""
        schema = self._widened(rows.schema)
        by_month_of = self._state.by_month_of if self.exists() else by_month_of
        staged = [self._stage(rows, schema, by_month_of, regroup)]
        self._publish(
            schema, staged, self.note | (metadata or {}), subpaths, by_month_of
        )

    def overwrite(
        self, rows: DataFrame, metadata: dict | None = None, keep_schema: bool = False
    ) -> DataFrame:
        """Overwrite all rows and writer metadata, and the schema unless ``keep_schema`` is set."""
        schema = rows.schema
        if keep_schema and self.exists():
            schema = self.schema
            if extra_cols := self._widened(rows.schema).names[len(schema) :]:
                raise SchemaConflictError(
                    f"{self.path} has no column {', '.join(extra_cols)}"
                )
        self._publish(
            schema,
            [self._stage(rows, schema, None)],
            metadata or {},
            replaced=[UNPARTITIONED],
        )
        return self.read()

    def clear(self) -> None:
        """Drop the table, so that its directory is gone and ``exists`` returns False."""
        if self.exists():
            self._publish(None, [], {}, replaced=[UNPARTITIONED])

    def unused_folders(self) -> list[str]:
        """List the directories of replaced, failed or in-progress writes, for a retention job."""
        roots = (f"{self._beside}/replaced", f"{self._beside}/staged")
        return [f"{root}/{name}" for root in roots for name in self._files.names(root)]

    def discard_own_leftovers(self) -> list[str]:
        """Delete unused files written by this process and return directories with other files."""
        remaining_dirs = []
        for directory in self.unused_folders():
            files = self._files.data_files(directory)
            own_files = [file for file in files if OWN_FILES in file]
            for file in own_files:
                self._files.remove(f"{directory}/{file}")
            if len(own_files) < len(files) or self._files.exists(
                f"{directory}/_temporary"
            ):
                remaining_dirs.append(directory)
        return remaining_dirs

    def _stage(
        self,
        rows: DataFrame,
        schema: StructType,
        by_month_of: str | None,
        regroup: bool = True,
    ) -> StagedWrite:
        if MONTH_KEY_COL in rows.columns:
            raise SchemaConflictError(f"the column name {MONTH_KEY_COL} is reserved")
        if rows.columns != schema.names:
            rows = rows.to(schema.toNullable())
        if by_month_of:
            rows = rows.withColumn(MONTH_KEY_COL, month_key(rows, by_month_of))
            rows = rows.hint("rebalance", MONTH_KEY_COL) if regroup else rows
        name = uuid.uuid4().hex
        staging_dir = f"{self._beside}/staged/{name}"
        writer = rows.write.option("mapreduce.output.basename", OWN_FILES)
        writer.save(
            staging_dir,
            self.file_format,
            partitionBy=MONTH_KEY_COL if by_month_of else None,
        )
        return StagedWrite(name, schema)

    def _widened(self, *schemas: StructType) -> StructType:
        """Merge ``schemas`` into the table schema, appending new columns. Types must match."""
        fields = {
            existing.name.lower(): existing
            for existing in (self.schema if self.exists() else [])
        }
        for incoming in (incoming for schema in schemas for incoming in schema):
            existing = fields.setdefault(incoming.name.lower(), incoming)
            types = existing.dataType.simpleString(), incoming.dataType.simpleString()
            if types[0] != types[1]:
                raise SchemaConflictError(
                    f"{existing.name} is stored as {types[0]}, not {types[1]}"
                )
        return StructType(list(fields.values()))

    def _stored_schema(self) -> StructType:
        schema = self.schema
        return (
            schema.add(MONTH_KEY_COL, IntegerType())
            if self._state.by_month_of
            else schema
        )

    def _publish(
        self,
        schema: StructType | None,
        staged: Sequence[StagedWrite],
        metadata: dict,
        replaced: Sequence[str],
        by_month_of: str | None = None,
    ) -> None:
        if not self.exists() and self._files.names(self.path):
            raise FileExistsError(f"{self.path} holds files that are not this table's")
        schema_json = None if schema is None else schema.jsonValue()
        names = [write.name for write in staged]
        version = self.version + 1
        state = TableState(
            self.file_format,
            version,
            schema_json,
            by_month_of,
            metadata,
            names,
            replaced,
        )
        self._files.create_json(self._state_file(state.version), asdict(state))
        self._settle(state)
        for name in names:
            self._files.remove(f"{self._beside}/staged/{name}")

    def _settle(self, state: TableState) -> None:
        """Complete any pending file moves of a commit. Idempotent."""
        fs = self._files
        done_marker = self._done_mark(state.version)
        if not fs.exists(done_marker):
            for subpath in state.replaced:
                archive_path = f"{self._beside}/replaced/{state.version}/{subpath}"
                if not fs.exists(archive_path) and not fs.move(
                    f"{self.path}/{subpath}", archive_path
                ):
                    fs.make_folder(archive_path)
            for stage_index, name in enumerate(state.staged):
                self._move_in(f"{self._beside}/staged/{name}", state, stage_index)
            fs.make_folder(done_marker)
        self._state = state

    def _move_in(self, staging_dir: str, state: TableState, stage_index: int) -> None:
        if UNPARTITIONED in state.replaced:
            self._files.move(staging_dir, self.path)
            return
        self._files.make_folder(self.path)
        for file in self._files.data_files(staging_dir):
            partition, separator, name = file.rpartition("/")
            target = f"{self.path}/{partition}{separator}{_build_file_prefix(state.version, stage_index)}{name}"
            self._files.move(f"{staging_dir}/{file}", target)

    def _state_file(self, version: int) -> str:
        return f"{self.state_folder}/{version}.json"

    def _done_mark(self, version: int) -> str:
        return f"{self.state_folder}/{version}.done"


def month_key(rows: DataFrame, col_name: str) -> Column:
    """Return a date or timestamp column's month as ``yyyymm``, ignoring the session time zone."""
    value = column(col_name)
    if isinstance(rows.schema[col_name].dataType, TimestampType):
        value = F.date_from_unix_date(
            F.floor(F.unix_seconds(value) / 86_400).cast("int")
        )
    return F.coalesce(F.year(value) * 100 + F.month(value), F.lit(0))


def _build_file_prefix(version: int, stage_index: int | str) -> str:
    """Build a prefix that sorts newer files first, as readers infer the schema from the first file."""
    return f"{10**10 - version:010d}-{stage_index}-"
