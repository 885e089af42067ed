"""Ways to make a job or a task fail on purpose."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.sources.files import HadoopFileSystem
from cupel.sources.table import Table

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopping_at(table: Table, after_write: bool = False) -> Iterator[None]:
    """Expect a job to stop just before, or just after, its write to ``table`` becomes visible."""
    create_json = HadoopFileSystem.create_json

    def create_or_stop(files: HadoopFileSystem, path: str, content: dict) -> None:
        is_stop = path.startswith(table.state_folder)
        if after_write or not is_stop:
            create_json(files, path, content)
        if is_stop:
            raise OSError(INJECTED_FAILURE_MESSAGE)

    with patch.object(HadoopFileSystem, "create_json", create_or_stop):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield


@contextmanager
def unreadable(*tables: Table) -> Iterator[None]:
    """Make a job fail if it opens any file that ``tables`` hold now."""
    files = (file for table in tables for file in Path(table.path).rglob("*.parquet"))
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in contents.items():
            file.write_bytes(content)


def inject_failure(rows: DataFrame) -> DataFrame:
    """``rows``, except that computing them fails."""
    return rows.filter(F.assert_true(F.rand() > 2, INJECTED_FAILURE_MESSAGE).isNull())


def inject_transient_failure(rows: DataFrame) -> DataFrame:
    """``rows``, except that each task's first attempt fails after it has passed its rows on."""

    def pass_on(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return rows.mapInArrow(pass_on, rows.schema)
