"""Tests for end-to-end pipeline runs, the rerun guard, and resuming after a failure."""

from datetime import date
from pathlib import Path

import pytest

from cupel import Lake, RunClock, build_gold, resume, run_stages, summarize
from cupel.plans.gold import is_gold_current
from cupel.plans.repair import reprocess_quarantine
from cupel.plans.run import AlreadyLoadedError
from cupel.plans.silver import UnfinishedRunError, run_of
from cupel.plans.summary import compute_layer_totals
from cupel.transactions import ID_COL
from tests.support.faults import stopping_at
from tests.support.rows import (
    CORE_SCHEMA,
    TODAY,
    create_df,
    make_transaction,
    values,
    write_csv,
)

DOWNSTREAM_TABLES = [
    "quarantine",
    "silver",
    "dq_metrics",
    "daily_revenue",
    "quarantine_metrics",
]


@pytest.fixture
def delivery(spark):
    return create_df(
        spark,
        [
            make_transaction("A"),
            make_transaction("A"),
            make_transaction("B", day="2026-01-01"),
        ],
        CORE_SCHEMA,
    )


def get_table_versions(lake):
    return [table.version for table in lake.layers().values()]


def test_layers_are_written_under_lake_root(lake, clock, delivery):
    run_stages(lake, [delivery], clock)
    root = Path(lake.root)
    assert {str(path.parent.relative_to(root)) for path in root.rglob("*.parquet")} == {
        "bronze",
        "silver",
        "quarantine",
        "dq_metrics",
        "gold/daily_revenue",
        "gold/quarantine_metrics",
    }


def test_layers_are_queryable_as_sql_views(spark, lake, clock, delivery):
    run_stages(lake, [delivery], clock)
    new_session = spark.newSession()
    Lake(new_session, lake.root).create_views()
    assert values(new_session.sql("SELECT * FROM quarantine"), ID_COL) == ["B"]


def test_rerun_raises_and_leaves_files_unchanged(lake, clock, delivery):
    run_stages(lake, [delivery], clock)
    files_before = set(Path(lake.root).rglob("*"))
    with pytest.raises(AlreadyLoadedError):
        run_stages(lake, [delivery], clock)
    assert set(Path(lake.root).rglob("*")) == files_before


def test_arguments_are_validated_before_reset(lake, clock, delivery):
    lake.bronze.append(delivery)
    with pytest.raises(ValueError, match="if_loaded"):
        run_stages(lake, [delivery], clock, if_loaded="overwrite")
    with pytest.raises(TypeError, match="list"):
        run_stages(lake, "one/path.csv", clock, if_loaded="reset")
    assert lake.bronze.exists()


def test_empty_load_does_not_block_next_run(lake, clock, delivery, tmp_path):
    # The malformed CSV line is synthetic test data.
    outputs = run_stages(lake, [write_csv(tmp_path / "bad.csv", "cut,short")], clock)
    assert len(outputs.bronze.refused) == 1
    assert set(values(summarize(lake), "row_count")) == {0}
    assert run_stages(lake, [delivery], clock).silver.silver.count() == 1


@pytest.mark.parametrize("layer", DOWNSTREAM_TABLES)
def test_resume_recovers_from_failure_at_any_write(spark, lake, clock, delivery, layer):
    run_stages(lake, [delivery], clock)
    with stopping_at(getattr(lake, layer)):
        run_stages(lake, [delivery], RunClock.now(spark, TODAY), if_loaded="append")

    restarted_lake = Lake(spark, lake.root)
    resume(restarted_lake)
    assert tuple(compute_layer_totals(restarted_lake).first()) == (6, 2, 2, 20)
    assert run_of(lake.silver) == run_of(lake.quarantine) == run_of(lake.dq_metrics)
    assert (
        lake.silver.version == lake.quarantine.version == lake.dq_metrics.version == 2
    )
    assert is_gold_current(lake)


def test_gold_and_reprocessing_reject_layers_from_different_runs(
    spark, lake, clock, delivery
):
    run_stages(lake, [delivery], clock)
    with stopping_at(lake.silver):
        run_stages(lake, [delivery], clock, if_loaded="append")
    with pytest.raises(UnfinishedRunError):
        build_gold(lake)
    with pytest.raises(UnfinishedRunError):
        reprocess_quarantine(lake, clock)
    assert values(lake.daily_revenue.read(), "total_revenue") == [10]


def test_resuming_completed_run_is_noop_unless_date_changes(lake, clock, delivery):
    run_stages(lake, [delivery], clock)
    versions_before = get_table_versions(lake)
    resume(lake)
    assert get_table_versions(lake) == versions_before
    resume(lake, today=date(2026, 1, 1))
    assert values(lake.silver.read(), ID_COL) == ["A", "B"]
