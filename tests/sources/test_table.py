"""Tests for table storage, including schema evolution and failed writes."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from cupel.sources.files import HadoopFileSystem
from cupel.sources.table import MissingTableError, SchemaConflictError, Table
from tests.support.faults import (
    INJECTED_FAILURE_MESSAGE,
    inject_failure,
    inject_transient_failure,
    stopping_at,
)
from tests.support.rows import bag, create_df, values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def numbers(spark):
    return lambda *items: create_df(spark, [(number,) for number in items], "n int")


def read_raw_values(table):
    """Return the sorted ``n`` values from every Parquet file under the table path, whatever its name."""
    files = Path(table.path).rglob("*.parquet")
    return sorted(
        number for file in files for number in pq.read_table(file)["n"].to_pylist()
    )


def test_read_before_first_write_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_append_matches_columns_by_name_and_evolves_schema(
    spark, tmp_path, numbers, file_format
):
    table = Table(spark, tmp_path / "table", file_format)
    table.append(numbers(1))
    table.append(create_df(spark, [("two", 2)], "word string, n int"))
    assert bag(table.last_appended()) == {(2, "two"): 1}
    Table(spark, table.path).append(numbers(3))
    reopened_table = Table(spark, table.path)
    assert reopened_table.file_format == file_format
    assert set(bag(reopened_table.read())) == {(1, None), (2, "two"), (3, None)}
    # Without mergeSchema, Spark infers the ORC schema from whichever file is listed first.
    direct_read_df = spark.read.load(
        table.path, file_format, mergeSchema=file_format == "orc"
    )
    assert bag(direct_read_df) == bag(reopened_table.read())


def test_append_with_conflicting_type_writes_nothing(spark, table, numbers):
    table.append(numbers(1))
    with pytest.raises(SchemaConflictError, match="n is stored as int, not string"):
        table.append(create_df(spark, [("two",)], "N string"))
    assert values(table.read(), "n") == [1]
    assert not table.unused_folders()


def test_overwrite_replaces_data_and_schema(spark, table, numbers):
    table.append(create_df(spark, [(1, "one")], "n int, word string"))
    assert bag(table.overwrite(numbers(2))) == {(2,): 1}


def test_overwrite_with_keep_schema_rejects_schema_changes(spark, table, numbers):
    table.overwrite(numbers(1), keep_schema=True)
    table.overwrite(numbers(2), keep_schema=True)
    for schema in ("n date", "n int, word string"):
        with pytest.raises(SchemaConflictError):
            table.overwrite(create_df(spark, [], schema), keep_schema=True)
    assert values(table.read(), "n") == [2]


def test_overwrite_can_read_from_same_table(table, numbers):
    original_df = table.overwrite(numbers(1))
    assert values(table.overwrite(original_df.selectExpr("n + 1 AS n")), "n") == [2]
    with pytest.raises(Exception, match="FILE_NOT_EXIST"):
        original_df.collect()


@pytest.mark.parametrize("write", [Table.append, Table.overwrite])
def test_failed_write_leaves_table_unchanged(spark, table, numbers, write):
    table.append(numbers(1), {"step": 1})
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        write(
            table,
            inject_failure(spark.range(9).selectExpr("int(id) AS n")),
            {"step": 2},
        )
    with stopping_at(table):
        write(table, numbers(3), {"step": 3})
    reopened_table = Table(spark, table.path)
    assert (values(reopened_table.read(), "n"), reopened_table.note) == (
        [1],
        {"step": 1},
    )
    assert read_raw_values(table) == [1]


def test_task_retries_do_not_duplicate_rows(spark, table):
    table.append(inject_transient_failure(spark.range(100, numPartitions=2)))
    assert values(table.read(), "id") == list(range(100))


def test_replace_preserves_unaffected_files(table, numbers):
    table.append(numbers(1).coalesce(1))
    (first_file,) = Path(table.path).glob("*.parquet")
    table.append(numbers(2))
    table.replace(table.files_with(lambda df: df.filter("n = 2")), numbers(3, 4))
    assert first_file.exists()
    assert values(table.read(), "n") == read_raw_values(table) == [1, 3, 4]
    assert table.last_appended() is None


def test_read_prunes_month_partitions(spark, table):
    def create_dates_df(*days):
        return create_df(spark, list(enumerate(days)), "n int, day date")

    table.append(
        create_dates_df(date(2024, 3, 1), date(2025, 3, 1), None), by_month_of="day"
    )
    table.append(create_dates_df(date(2025, 3, 31)))
    pruned_df = table.read(table.parts_for("day", [202503, 203001, 0]))
    assert values(pruned_df, "day") == [None, date(2025, 3, 1), date(2025, 3, 31)]
    assert table.read(table.parts_for("day", [])).isEmpty()
    assert table.read().columns == ["n", "day"]


def test_replaced_files_are_archived_not_deleted(table, numbers):
    table.append(numbers(1))
    table.overwrite(numbers(2))
    assert read_raw_values(table) == [2]
    table.clear()
    assert not table.exists() and not Path(table.path).exists()
    archived_values = [
        pq.read_table(folder)["n"].to_pylist() for folder in table.unused_folders()
    ]
    assert archived_values == [[1], [2]]
    table.append(numbers(3))
    assert read_raw_values(table) == [3]


@pytest.mark.parametrize("moves", [0, 1, 2])
@pytest.mark.parametrize(
    ("write", "expected"), [(Table.append, [1, 2, 3]), (Table.overwrite, [2, 3])]
)
def test_recovers_from_interrupted_file_moves(
    spark, table, numbers, write, expected, moves
):
    table.append(numbers(1))
    original_move = HadoopFileSystem.move
    move_results = []

    def move_then_fail(fs, source, target):
        if len(move_results) < moves:
            move_results.append(original_move(fs, source, target))
        if len(move_results) == moves:
            raise OSError(INJECTED_FAILURE_MESSAGE)
        return move_results[-1]

    with patch.object(HadoopFileSystem, "move", move_then_fail), pytest.raises(
        OSError, match=INJECTED_FAILURE_MESSAGE
    ):
        write(table, numbers(2, 3))
    assert (
        values(Table(spark, table.path).read(), "n")
        == read_raw_values(table)
        == expected
    )


def test_state_file_size_does_not_grow_with_history(spark, table, numbers):
    for number in range(5):
        table.append(numbers(number))
    assert (
        len({file.stat().st_size for file in Path(table.state_folder).glob("*.json")})
        == 1
    )
    assert Table(spark, table.path).version == 5


def test_writes_are_visible_across_table_instances(spark, table, numbers):
    other_table = Table(spark, table.path)
    assert not other_table.exists()
    table.append(numbers(1))
    other_table.append(numbers(2))
    assert values(table.read(), "n") == [1, 2]


def test_partition_column_name_is_reserved(spark, table):
    with pytest.raises(SchemaConflictError, match="reserved"):
        table.append(create_df(spark, [], "month_key string"))


def test_state_file_is_never_overwritten(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "1.json")
    fs.create_json(path, {"writer": "first"})
    with pytest.raises(FileExistsError):
        fs.create_json(path, {"writer": "second"})
    assert fs.read_json(path) == {"writer": "first"}


def test_overwrite_rejects_directory_with_unmanaged_files(table, numbers):
    numbers(1).write.parquet(table.path)
    with pytest.raises(FileExistsError):
        table.overwrite(numbers(2))
    assert read_raw_values(table) == [1]
