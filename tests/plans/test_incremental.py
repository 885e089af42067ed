"""Tests for incremental jobs, which process only new loads."""

from datetime import date, datetime

import pytest

from cupel import (
    Lake,
    Policy,
    RunClock,
    promote,
    resume,
    run_increment,
    run_stages,
    summarize,
)
from cupel.operators.metrics import FAILED_COUNT, RULE_NAME
from cupel.operators.revenue import daily_revenue
from cupel.operators.validation import deduplicate_valid_rows
from cupel.plans.appends import TableOwnershipError
from cupel.plans.bronze import append_load
from cupel.plans.incremental import (
    LateLoadError,
    merge_new_records,
    get_new_records,
    refresh_daily_revenue,
    upsert_latest,
)
from cupel.plans.repair import roll_back_replayed_loads
from cupel.plans.summary import compute_increment_totals, compute_layer_totals
from cupel.sentiment.wordlist import english_word_list, word_list_scorer
from cupel.transactions import (
    DATE_COL,
    ID_COL,
    ID_RULE,
    LOAD_TS_COL,
    RATING_COL,
    field_rules,
)
from tests.support.faults import stopping_at, unreadable
from tests.support.plans import get_query_plan
from tests.support.rows import (
    CORE_SCHEMA,
    TODAY,
    bag,
    create_df,
    collect_by_key,
    make_transaction,
    values,
)

FIRST_BATCH = [
    make_transaction("A", loaded="2025-03-01"),
    make_transaction(None, loaded="2025-03-01"),
]
SECOND_BATCH = [make_transaction(key, loaded="2025-03-02") for key in ("A", "B", None)]


def test_redelivered_file_is_merged_once(spark, lake, clock, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    df = create_df(
        spark,
        [
            make_transaction("A"),
            make_transaction("B", day=None),
            make_transaction(None),
        ],
        CORE_SCHEMA,
    )
    for folder in ("monday", "tuesday"):
        append_load(lake, df.selectExpr("*", f"'{folder}' AS folder"))
        merge_new_records(lake, clock)
    assert collect_by_key(lake.silver.read(), ID_COL, "folder") == {
        "A": "monday",
        "B": "monday",
    }
    assert lake.quarantine.read().count() == 2

    merge_new_records(lake, clock)
    assert lake.silver.version == lake.quarantine.version == 2


@pytest.mark.parametrize("layer", ["silver", "quarantine", "dq_metrics"])
def test_interrupted_merge_completes_on_retry(spark, lake, clock, layer):
    merge_new_records(lake, clock, bronze=create_df(spark, FIRST_BATCH))
    with stopping_at(getattr(lake, layer)):
        merge_new_records(
            lake, clock, bronze=create_df(spark, FIRST_BATCH + SECOND_BATCH)
        )
    merge_new_records(lake, clock, bronze=create_df(spark, FIRST_BATCH + SECOND_BATCH))
    first_load_ts_by_id = {"A": datetime(2025, 3, 1), "B": datetime(2025, 3, 2)}
    assert (
        collect_by_key(lake.silver.read(), ID_COL, LOAD_TS_COL) == first_load_ts_by_id
    )
    assert values(lake.quarantine.read(), LOAD_TS_COL) == list(
        first_load_ts_by_id.values()
    )
    assert collect_by_key(lake.dq_metrics.read(), RULE_NAME, FAILED_COUNT)[ID_RULE] == 2


@pytest.mark.parametrize("layer", ["silver", "quarantine", "dq_metrics"])
def test_merge_resumed_next_day_validates_against_original_run_date(
    spark, lake, clock, layer
):
    lake.bronze.append(
        create_df(spark, [make_transaction("A", day="2026-01-01", loaded="2025-12-31")])
    )
    with stopping_at(getattr(lake, layer)):
        merge_new_records(lake, clock)
    lake.bronze.append(
        create_df(spark, [make_transaction("B", day="2026-01-01", loaded="2026-01-01")])
    )
    merge_new_records(lake, RunClock.now(spark, date(2026, 1, 1)))
    assert (
        values(lake.quarantine.read(), ID_COL),
        values(lake.silver.read(), ID_COL),
    ) == (["A"], ["B"])


def test_merge_labels_sentiment_when_policy_has_scorer(spark, lake, clock):
    policy = Policy(word_list_scorer(english_word_list(spark)))
    merge_new_records(
        lake,
        clock,
        policy,
        create_df(spark, [make_transaction("A", review="Awful.", stars=5)]),
    )
    assert values(lake.quarantine.read(), ID_COL) == ["A"]


def test_merge_rejects_tables_owned_by_full_run(spark, lake, clock):
    lake.bronze.append(create_df(spark, FIRST_BATCH))
    promote(lake, clock)
    with pytest.raises(TableOwnershipError):
        merge_new_records(lake, clock)


def test_merge_rejects_policy_with_max_invalid_share(lake, clock):
    with pytest.raises(ValueError, match="hold back"):
        merge_new_records(lake, clock, Policy(max_invalid_share=0.3))


def test_upsert_replaces_row_only_with_newer_valid_version(spark, lake):
    table = lake.table("current")
    newest = make_transaction(stars=2, loaded="2025-05-01")
    older = make_transaction(stars=1, loaded="2025-04-01")
    invalid = make_transaction(stars=3, amount="-1.00", loaded="2025-06-01")
    for row in (older, newest, older, invalid, newest):
        upsert_latest(table, create_df(spark, [row]), field_rules(TODAY))
    assert collect_by_key(table.read(), ID_COL, RATING_COL) == {"T1": 2}


def test_upsert_rewrites_only_affected_month_partitions(spark, lake):
    table = lake.table("current")
    rules = field_rules(TODAY)
    rows = [
        make_transaction("A", loaded="2025-01-01"),
        *(make_transaction(key, loaded="2025-02-01") for key in "BC"),
    ]
    upsert_latest(table, create_df(spark, rows), rules)
    files_before = set(table.read().inputFiles())
    upsert_latest(
        table,
        create_df(spark, [make_transaction("B", stars=5, loaded="2025-03-01")]),
        rules,
    )
    assert values(
        spark.read.parquet(*files_before.intersection(table.read().inputFiles())),
        ID_COL,
    ) == ["A"]
    assert collect_by_key(table.read(), ID_COL, RATING_COL) == {"A": 3, "B": 5, "C": 3}


def test_incremental_revenue_refresh_matches_full_rebuild(spark, lake):
    revenue_table = lake.daily_revenue
    rules = field_rules(TODAY)
    append_load(
        lake,
        create_df(
            spark,
            [make_transaction(day="2025-01-01"), make_transaction(day=None)],
            CORE_SCHEMA,
        ),
    )
    refresh_daily_revenue(revenue_table, lake.bronze.read(), rules)
    append_load(
        lake,
        create_df(
            spark,
            [
                make_transaction(day="2025-01-02"),
                make_transaction(day=None),
                make_transaction(day=None),
            ],
            CORE_SCHEMA,
        ),
    )

    changes_df = refresh_daily_revenue(revenue_table, lake.bronze.read(), rules)
    assert collect_by_key(changes_df, DATE_COL, "change_kind") == {
        date(2025, 1, 2): "added",
        None: "restated",
    }
    assert refresh_daily_revenue(revenue_table, lake.bronze.read(), rules).isEmpty()
    assert bag(revenue_table.read()) == bag(
        daily_revenue(deduplicate_valid_rows(lake.bronze.read(), rules))
    )


def test_merge_matches_full_run_schema_and_counts(spark, lake, clock, tmp_path):
    full_run = promote(
        Lake(spark, tmp_path / "full"),
        clock,
        bronze=create_df(spark, FIRST_BATCH * 2 + SECOND_BATCH),
    )
    for name, rows in {"first": FIRST_BATCH * 2, "second": SECOND_BATCH}.items():
        run_increment(lake, name, [create_df(spark, rows)], clock)
    assert lake.silver.read().dtypes == full_run.silver.dtypes
    assert bag(lake.quarantine.read()) == bag(full_run.quarantine)
    assert bag(lake.dq_metrics.read()) == bag(full_run.dq_metrics)
    assert dict(summarize(lake).collect())["clean"] == 2


@pytest.mark.parametrize("layer", ["bronze", "silver", "daily_revenue"])
def test_incremental_run_is_idempotent_after_failure_and_success(
    spark, lake, clock, layer
):
    run_increment(lake, "first", [create_df(spark, FIRST_BATCH)], clock)
    with stopping_at(getattr(lake, layer)):
        run_increment(lake, "second", [create_df(spark, SECOND_BATCH)], clock)
    for _ in range(2):
        run_increment(lake, "second", [create_df(spark, SECOND_BATCH)], clock)
        assert tuple(compute_layer_totals(lake).first()) == (5, 2, 2, 20)


def test_lake_stays_incremental_after_resume_and_rollback(spark, lake, clock):
    replayed_batch = [make_transaction(key, loaded="2025-03-03") for key in ("A", None)]
    run_increment(
        lake,
        "all",
        [create_df(spark, FIRST_BATCH + SECOND_BATCH + replayed_batch)],
        clock,
    )
    resume(lake)
    assert tuple(compute_layer_totals(lake).first()) == (7, 2, 3, 20)
    with pytest.raises(TableOwnershipError, match="merges"):
        run_stages(lake, [], clock, if_loaded="append")
    roll_back_replayed_loads(lake, clock)
    assert tuple(compute_layer_totals(lake).first()) == (5, 2, 2, 20)
    assert collect_by_key(lake.dq_metrics.read(), RULE_NAME, FAILED_COUNT)[ID_RULE] == 2
    merge_new_records(lake, clock)


def test_load_older_than_watermark_is_rejected(spark, lake, clock):
    run_increment(lake, "second", [create_df(spark, SECOND_BATCH)], clock)
    with pytest.raises(LateLoadError):
        run_increment(lake, "first", [create_df(spark, FIRST_BATCH)], clock)
    assert lake.bronze.read().count() == len(SECOND_BATCH)
    lake.bronze.append(create_df(spark, FIRST_BATCH))
    with pytest.raises(LateLoadError):
        merge_new_records(lake, clock)


def test_single_day_increment_reads_one_silver_month_partition(spark, lake, clock):
    monthly_rows = [
        make_transaction(f"T{month}", day=f"2025-{month:02d}-01")
        for month in range(1, 13)
    ]
    merge_new_records(lake, clock, bronze=create_df(spark, monthly_rows))
    increment_df = create_df(
        spark, [make_transaction(key, day="2025-03-01") for key in ("T3", "new")]
    )
    new_records_df = get_new_records(increment_df, lake.silver, Policy())
    assert (len(lake.silver.read().inputFiles()), len(new_records_df.inputFiles())) == (
        12,
        1,
    )
    assert values(new_records_df, ID_COL) == ["new"]


def test_incremental_run_reads_only_new_bronze_files(spark, lake, clock):
    run_increment(lake, "first", [create_df(spark, FIRST_BATCH)], clock)
    edge_case_rows = [
        make_transaction(key, day=None, review=None, loaded="2025-03-03")
        for key in ("A", "A", None, None)
    ]
    with unreadable(lake.bronze):
        run_increment(lake, "empty", [create_df(spark, [])], clock)
        lake.bronze.append(create_df(spark, SECOND_BATCH))
        run_increment(lake, "odd", [create_df(spark, edge_case_rows)], clock)
    with unreadable(lake.bronze):
        run_increment(lake, "nothing", [], clock)
    assert tuple(compute_increment_totals(lake, clock).first()) == (
        4,
        0,
        0,
        2,
        3,
        3,
        4,
        30,
    )


def test_merge_finds_new_loads_after_bronze_overwrite(spark, lake, clock):
    run_increment(lake, "first", [create_df(spark, FIRST_BATCH)], clock)
    lake.bronze.overwrite(create_df(spark, FIRST_BATCH + SECOND_BATCH))
    run_increment(
        lake,
        "third",
        [create_df(spark, [make_transaction("C", loaded="2025-03-03")])],
        clock,
    )
    assert tuple(compute_layer_totals(lake).first()) == (6, 3, 2, 30)


def test_new_row_with_null_load_timestamp_is_rejected(spark, lake, clock):
    run_increment(lake, "first", [create_df(spark, FIRST_BATCH)], clock)
    lake.bronze.append(
        create_df(spark, [*SECOND_BATCH, make_transaction() | {LOAD_TS_COL: None}])
    )
    with pytest.raises(LateLoadError):
        merge_new_records(lake, clock)


def test_increment_totals_scan_each_table_once(spark, lake, clock):
    run_increment(lake, "nothing", [], clock)
    totals_df = compute_increment_totals(lake, clock)
    assert get_query_plan(totals_df).count("FileScan") == 4
    assert tuple(totals_df.first()) == (0,) * 8
