"""Tests for replaying stored data through a streaming job in micro-batches."""

from collections import Counter
from functools import partial

from cupel.streaming.ingest import start_ingest
from cupel.streaming.replay import replay_files, replay_loads
from cupel.streaming.runner import start
from cupel.transactions import ID_COL, LOAD_TS_COL, RECORD_SCHEMA
from tests.support.rows import bag, make_csv_line, create_df, make_transaction, values


def test_replays_loads_in_order_across_batches(spark):
    load_day_by_id = {"A": 1, "B": 2, "C": 5, "D": 9}
    bronze_df = create_df(
        spark,
        [
            make_transaction(key, loaded=f"2025-03-0{day}")
            for key, day in load_day_by_id.items()
        ],
    )
    batches = []
    replay_loads(
        bronze_df,
        partial(start, write=lambda batch: batches.append(values(batch.rows, ID_COL))),
    )
    assert batches == [["A", "B"], ["C"], ["D"]]


def test_replay_does_not_split_files_across_batches(spark, lake):
    lines_df = create_df(
        spark,
        [
            ("drop", f"{file_index}.csv", line_no, make_csv_line())
            for file_index in range(12)
            for line_no in (2, 3)
        ],
        "folder string, file_name string, line_no long, line_text string",
    )
    replay_files(lines_df, RECORD_SCHEMA, partial(start_ingest, lake))
    assert lake.bronze.version == 3
    assert Counter(bag(lake.bronze.read(), "file_name", LOAD_TS_COL).values()) == {
        2: 12
    }
