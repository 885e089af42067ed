"""Tests for streaming CSV ingestion. The malformed lines are synthetic test data."""

import pytest

from cupel.plans.summary import compute_layer_totals
from cupel.sources.csv_lines import write_files
from cupel.streaming.ingest import start_all_stages, start_ingest
from cupel.streaming.runner import StreamSettings
from cupel.transactions import ID_COL, RECORD_SCHEMA
from tests.support.faults import stopping_at, unreadable
from tests.support.plans import write_plans
from tests.support.rows import bag, make_csv_line, create_df, values, write_csv


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def catch_up(lake, inbox, tmp_path):
    settings = StreamSettings(str(tmp_path / "checkpoint"))
    return lambda: start_ingest(lake, inbox, settings).awaitTermination()


@pytest.mark.parametrize("layer", ["landed_files", "bronze"])
def test_valid_files_are_ingested_exactly_once_across_restart(
    lake, inbox, catch_up, layer
):
    write_csv(inbox / "mon" / "a.csv", make_csv_line("A"), make_csv_line("A"))
    write_csv(inbox / "tue" / "a.csv", make_csv_line("B"), make_csv_line(stars="five"))
    with stopping_at(getattr(lake, layer)):
        catch_up()
    write_csv(inbox / "tue" / "b c.csv", make_csv_line("C"))
    catch_up()
    assert bag(lake.bronze.read(), "folder", "file_name", ID_COL) == {
        ("mon", "a.csv", "A"): 2,
        ("tue", "b c.csv", "C"): 1,
    }
    assert bag(lake.landed_files.read(), "folder", "file_name", "status") == {
        ("mon", "a.csv", "loaded"): 1,
        ("tue", "a.csv", "refused"): 1,
        ("tue", "b c.csv", "loaded"): 1,
    }


def test_malformed_part_rejects_entire_file(spark, lake, inbox, catch_up):
    lines_df = create_df(
        spark,
        [
            ("f", "a", 2, make_csv_line("A")),
            ("f", "a", 9, "cut,short"),
            ("f", "b", 9, make_csv_line("B")),
        ],
        "folder string, file_name string, line_no long, line_text string",
    )
    write_files(lines_df, str(inbox), RECORD_SCHEMA, lines_per_part=5)
    catch_up()
    assert values(lake.bronze.read(), ID_COL) == ["B"]


def test_header_is_skipped_once_for_multi_split_file(lake, inbox, catch_up, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    write_csv(inbox / "a.csv", *(make_csv_line(f"T{i}") for i in range(100)))
    catch_up()
    assert lake.bronze.read().count() == 100
    assert bag(lake.landed_files.read(), "status", "data_lines") == {("loaded", 100): 1}


@pytest.mark.parametrize("layer", ["dq_metrics", "daily_revenue"])
def test_all_stages_stay_consistent_across_restart(lake, inbox, tmp_path, layer):
    def run_pipeline():
        start_all_stages(
            lake, inbox, StreamSettings(str(tmp_path / "all"))
        ).awaitTermination()

    write_csv(
        inbox / "a.csv", make_csv_line("A"), make_csv_line("A"), make_csv_line(key="")
    )
    with stopping_at(getattr(lake, layer)):
        run_pipeline()
    write_csv(inbox / "b.csv", make_csv_line("A"))
    run_pipeline()
    assert tuple(compute_layer_totals(lake).first()) == (4, 2, 1, 20)
    assert values(lake.dq_metrics.read(), "failed_record_count") == [0, 0, 0, 1, 1]


def test_new_load_reaches_silver_without_table_scan_or_extra_shuffle(
    lake, inbox, tmp_path
):
    edge_case_lines = [make_csv_line("A", day="", review=""), make_csv_line(key="")] * 2
    lines = [*edge_case_lines, "", *(make_csv_line(f"T{i}") for i in range(40))]

    def ingest_file(file_name):
        write_csv(inbox / file_name, *lines)
        start_all_stages(
            lake, inbox, StreamSettings(str(tmp_path / "all"))
        ).awaitTermination()

    ingest_file("a.csv")
    with unreadable(lake.bronze, lake.silver, lake.quarantine), write_plans(
        lake.silver
    ) as plans:
        ingest_file("b.csv")
    assert ["REBALANCE" in plan for plan in plans] == [False]
    assert len(lake.silver.read().inputFiles()) == 2
    assert tuple(compute_layer_totals(lake).first()) == (88, 82, 4, 820)
    assert values(lake.dq_metrics.read(), "failed_record_count") == [0, 0, 0, 4, 4]
