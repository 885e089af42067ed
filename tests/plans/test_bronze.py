"""Tests for bronze ingestion. The malformed lines are synthetic test data."""

import pytest
from pyspark.errors import AnalysisException

from cupel import ingest
from cupel.plans.bronze import LAST_LOAD_TS_KEY, append_load, ingest_all, salvage
from cupel.sources.csv_files import MalformedCsvError
from cupel.sources.csv_lines import read_lines
from cupel.transactions import ID_COL, LOAD_TS_COL, RECORD
from tests.support.rows import (
    CORE_SCHEMA,
    bag,
    make_csv_line,
    create_df,
    collect_by_key,
    make_transaction,
    values,
    write_csv,
)


def test_file_or_directory_is_ingested_as_single_load(lake, tmp_path):
    write_csv(tmp_path / "in" / "a.csv", make_csv_line("A"))
    write_csv(tmp_path / "in" / "b.csv", make_csv_line("B", amount="-1"))
    ingest(lake, tmp_path / "in")
    appended_df = ingest(lake, write_csv(tmp_path / "c.csv", make_csv_line("C")))
    assert (appended_df.columns, values(appended_df, ID_COL)) == (
        [*RECORD, LOAD_TS_COL],
        ["C"],
    )
    load_ts_by_id = collect_by_key(lake.bronze.read(), ID_COL, LOAD_TS_COL)
    assert (
        load_ts_by_id["A"]
        == load_ts_by_id["B"]
        < load_ts_by_id["C"]
        == appended_df.first()[LOAD_TS_COL]
    )


def test_malformed_line_aborts_entire_load(lake, tmp_path):
    ingest(lake, write_csv(tmp_path / "first.csv", make_csv_line("A")))
    write_csv(tmp_path / "in" / "good.csv", make_csv_line("B"))
    write_csv(tmp_path / "in" / "bad.csv", make_csv_line("C"), "cut,short")
    with pytest.raises(MalformedCsvError):
        ingest(lake, tmp_path / "in")
    assert values(lake.bronze.read(), ID_COL) == ["A"]


def test_ingest_all_rejects_malformed_file_and_loads_others_in_order(lake, tmp_path):
    lines = {"a": make_csv_line("A"), "bad": "cut,short", "b": make_csv_line("B")}
    paths = [write_csv(tmp_path / f"{name}.csv", line) for name, line in lines.items()]
    result = ingest_all(lake, paths)
    assert [values(load_df, ID_COL) for load_df in result.loads] == [["A"], ["B"]]
    assert list(result.refused) == [paths[1]]
    load_ts_by_id = collect_by_key(lake.bronze.read(), ID_COL, LOAD_TS_COL)
    assert load_ts_by_id["A"] < load_ts_by_id["B"]


def test_ingest_all_loads_nothing_on_non_parsing_error(lake, tmp_path):
    with pytest.raises(AnalysisException, match="missing.csv"):
        ingest_all(
            lake,
            [write_csv(tmp_path / "a.csv", make_csv_line()), tmp_path / "missing.csv"],
        )
    assert not lake.bronze.exists()


def test_load_timestamps_are_monotonic_when_clock_moves_backwards(spark, lake):
    df = create_df(spark, [make_transaction()], CORE_SCHEMA)
    append_load(lake, df, note={LAST_LOAD_TS_KEY: "2999-06-01T00:00:00.000000+00:00"})
    assert append_load(lake, df).first()[LOAD_TS_COL].year == 2999


def test_salvage_loads_valid_lines_and_stores_rejected_lines(spark, lake, tmp_path):
    path = write_csv(
        tmp_path / "drop" / "a.csv",
        make_csv_line("A"),
        "",
        "cut,short",
        make_csv_line("B"),
    )
    salvage(lake, read_lines(spark, path))
    assert values(lake.bronze.read(), ID_COL) == ["A", "B"]
    assert bag(lake.rejected_lines.read().drop("rejected_ts")) == {
        ("drop", "a.csv", 4, "cut,short", "field_count"): 1
    }
