"""Helpers for inspecting physical query plans."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter

from cupel.sources.table import Table


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain(mode)`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


@contextmanager
def write_plans(table: Table) -> Iterator[list[str]]:
    """Yield a list that captures the query plan of each write to ``table``."""
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(
        writer: DataFrameWriter, path: str, *args, **options
    ) -> None:
        if Path(path).is_relative_to(Path(table.state_folder).parent):
            plans.append(get_query_plan(writer._df))
        original_save(writer, path, *args, **options)

    with patch.object(DataFrameWriter, "save", capture_plan_and_save):
        yield plans
