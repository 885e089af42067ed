"""Comparing a result with what DuckDB makes of an SQL statement."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType


def connect(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """An in-process connection with a view on each table of ``data_dir``."""
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, statement: str, data_dir: Path) -> None:
    """Require the same columns and rows. Times of the run are only required not to be null."""
    stamps = [
        field.name for field in result.schema if field.dataType == TimestampType()
    ]
    actual = result.toArrow()
    assert not any(actual[name].null_count for name in stamps)
    actual = actual.drop_columns(stamps)
    with connect(data_dir) as connection:
        expected = connection.execute(statement)
        assert actual.column_names == [column[0] for column in expected.description]
        wanted = _counted(expected.fetchall())
    found = _counted(zip(*actual.to_pydict().values()))
    missing, surplus = wanted - found, found - wanted
    assert not missing and not surplus, f"rows differ on {data_dir.name}"


def _counted(rows: Iterable[tuple]) -> Counter:
    def comparable(value: object) -> object:
        return round(value, 9) if isinstance(value, float) else value

    return Counter(tuple(map(comparable, row)) for row in rows)
