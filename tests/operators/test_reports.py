"""Tests for revenue, load and data quality reports, using small hand-verifiable inputs."""

from datetime import date, datetime
from decimal import Decimal

from cupel.operators.corrections import apply_corrections
from cupel.operators.foreign_keys import check_referential_integrity
from cupel.operators.loads import (
    reconcile_loads,
    replayed_loads,
    detect_volume_anomalies,
)
from cupel.operators.revenue import daily_revenue, compute_revenue_trend
from cupel.transactions import DATE_COL, LOAD_TS_COL, field_rules
from tests.support.plans import get_query_plan
from tests.support.rows import TODAY, create_df, collect_by_key, make_transaction


def test_daily_revenue_includes_null_dates_and_duplicate_ids(spark):
    rows = [
        make_transaction("A", amount="0.10"),
        make_transaction("A", amount="0.20"),
        make_transaction("B", day=None),
    ]
    assert collect_by_key(
        daily_revenue(create_df(spark, rows)),
        DATE_COL,
        "total_revenue",
        "transaction_count",
    ) == {
        date(2025, 3, 1): (Decimal("0.30"), 2),
        None: (Decimal("10.00"), 1),
    }


def test_daily_revenue_prunes_silver_scan_to_two_columns(spark, lake):
    plan = get_query_plan(
        daily_revenue(lake.silver.overwrite(create_df(spark, [make_transaction()]))),
        "formatted",
    )
    columns = "transaction_amount:decimal(10,2),transaction_date:date"
    assert f"ReadSchema: struct<{columns}>" in plan


def test_rolling_week_spans_year_boundary_and_year_to_date_resets(spark):
    rows = [
        make_transaction(day=day)
        for day in ("2024-12-25", "2024-12-26", "2025-01-01", None)
    ]
    trend_df = compute_revenue_trend(daily_revenue(create_df(spark, rows)))
    assert collect_by_key(
        trend_df,
        DATE_COL,
        "revenue_7_days",
        "revenue_year_to_date",
        "missing_days_before",
    ) == {
        date(2024, 12, 25): (10, 10, None),
        date(2024, 12, 26): (20, 20, 0),
        date(2025, 1, 1): (20, 10, 5),
    }


def test_detects_replay_spanning_multiple_earlier_loads(spark):
    keys_by_day = {1: "AB", 2: "CD", 3: "BCC", 4: "CDE"}
    rows = [
        make_transaction(key, loaded=f"2025-03-0{day}")
        for day, keys in keys_by_day.items()
        for key in keys
    ]
    replays_df = replayed_loads(create_df(spark, rows))
    assert collect_by_key(
        replays_df, LOAD_TS_COL, "seen_before", "is_full_replay", "main_origin_ts"
    ) == {
        datetime(2025, 3, 1): (0, False, None),
        datetime(2025, 3, 2): (0, False, None),
        datetime(2025, 3, 3): (2, True, datetime(2025, 3, 1)),
        datetime(2025, 3, 4): (2, False, datetime(2025, 3, 2)),
    }


def test_reconciliation_detects_row_missing_from_silver(spark):
    bronze_df = create_df(
        spark,
        [
            make_transaction("A"),
            make_transaction("A"),
            make_transaction("lost"),
            make_transaction(None),
        ],
    )
    silver_df = create_df(spark, [make_transaction("A")])
    quarantine_df = create_df(spark, [make_transaction(None)])
    counts = reconcile_loads(
        bronze_df, silver_df, quarantine_df, field_rules(TODAY)
    ).first()
    assert (
        counts.bronze_rows
        - counts.silver_rows
        - counts.quarantine_rows
        - counts.dropped_rows
        == 1
    )


def test_volume_anomalies_flag_outage_and_backlog(spark):
    rows_per_day = {1: 10, 2: 10, 5: 30, 6: 4, 7: 20}
    rows = [
        make_transaction(loaded=f"2025-03-0{day}")
        for day, n in rows_per_day.items()
        for _ in range(n)
    ]
    alerts = (
        detect_volume_anomalies(create_df(spark, rows)).orderBy("load_day").collect()
    )
    assert [
        alert.status for alert in alerts
    ] == "usual usual missing missing high low usual".split()


def test_only_unambiguous_misspellings_are_corrected(spark):
    expected = {
        " TOYS ": "Toys",
        "Kitchn": "Kitchen",
        "Tools": "Tools",
        "Tols": "Tols",
        "x": "x",
    }
    df = create_df(
        spark,
        [(value, value) for value in (*expected, None)],
        "given string, value string",
    )
    corrected_df = apply_corrections(df, {"value": ["Toys", "Tools", "Kitchen"]})
    assert collect_by_key(corrected_df, "given", "value") == expected | {None: None}


def test_referential_integrity_distinguishes_orphans_from_null_keys(spark):
    child_df = create_df(spark, [(key,) for key in (1, 2, 2, 9, 9, 9, None)], "key int")
    parent_df = create_df(spark, [(key,) for key in (1, 2, 2, 3, None)], "id int")
    assert check_referential_integrity(
        child_df, "key", parent_df, "id"
    ).first().asDict() == {
        "row_count": 7,
        "null_key_rows": 1,
        "orphan_rows": 3,
        "orphan_keys": 1,
        "ambiguous_rows": 2,
        "unused_parent_keys": 1,
    }
