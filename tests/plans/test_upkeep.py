"""Tests for rule change backfills and customer erasure. All customer data is synthetic."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cupel import Lake, Policy, run_stages
from cupel.operators.rules import not_null
from cupel.plans.backfill import apply_rule_change
from cupel.plans.erasure import erase_customers
from cupel.sentiment.scorer import expression_scorer
from cupel.transactions import CUSTOMER_COL, ID_COL, RATING_COL, REVIEW_COL
from tests.support.faults import stopping_at
from tests.support.rows import bag, create_df, collect_by_key, make_transaction

RATING_REQUIRED_POLICY = Policy(rules=lambda _: [not_null("rated", RATING_COL)])
HISTORICAL_TRANSACTIONS = [
    make_transaction("fine"),
    *[make_transaction("free", amount="0.00"), make_transaction("unrated", stars=None)]
    * 2,
    make_transaction("both", amount="0.00", stars=None),
]
PURCHASES = [
    make_transaction("A", customer="secret", review="secret praise"),
    make_transaction("A", customer="secret", review="secret blame"),
    make_transaction(None, customer="secret", review="secret praise"),
    make_transaction("B", customer="staying"),
]


def find_files_containing(text, root):
    return [
        path
        for path in Path(root).rglob("*.parquet")
        if text in str(pq.read_table(path).to_pylist())
    ]


@pytest.mark.parametrize("layer", ["changed_verdicts", "silver"])
def test_backfill_matches_fresh_run_after_interruption(
    spark, lake, clock, tmp_path, layer
):
    run_stages(lake, [create_df(spark, HISTORICAL_TRANSACTIONS)], clock)
    with stopping_at(getattr(lake, layer)):
        apply_rule_change(lake, clock, RATING_REQUIRED_POLICY)
    assert collect_by_key(
        apply_rule_change(lake, clock, RATING_REQUIRED_POLICY),
        ID_COL,
        "movement",
        "stored_rows",
    ) == {
        "free": ("released", 1),
        "unrated": ("quarantined", 2),
        "both": ("reason_changed", 1),
    }
    fresh_lake = Lake(spark, tmp_path / "fresh")
    run_stages(
        fresh_lake,
        [create_df(spark, HISTORICAL_TRANSACTIONS)],
        clock,
        RATING_REQUIRED_POLICY,
    )
    for name, table in fresh_lake.layers().items():
        assert not table.exists() or bag(lake.layers()[name].read()) == bag(
            table.read()
        )
    assert apply_rule_change(lake, clock, RATING_REQUIRED_POLICY).isEmpty()
    assert lake.changed_verdicts.read().count() == 3


def test_erasure_removes_all_copies_and_preserves_reports(spark, lake, clock):
    policy = Policy(expression_scorer("stored", lambda _: F.lit("neutral")))
    for if_loaded in ("refuse", "reset"):
        run_stages(lake, [create_df(spark, PURCHASES)], clock, policy, if_loaded)
    report_tables = (lake.dq_metrics, lake.daily_revenue, lake.quarantine_metrics)
    report_versions = [table.version for table in report_tables]

    assert erase_customers(lake, create_df(spark, PURCHASES[:2])) == []
    assert not find_files_containing("secret", lake.root)
    assert bag(lake.silver.read(), CUSTOMER_COL, REVIEW_COL) == {
        (None, None): 2,
        ("staying", "Came in a box."): 1,
    }
    assert [table.version for table in report_tables] == report_versions

    bronze_version = lake.bronze.version
    erase_customers(lake, create_df(spark, PURCHASES[:2]))
    assert lake.bronze.version == bronze_version


def test_erasure_lists_copies_from_other_runs_for_manual_deletion(spark, lake, clock):
    run_stages(lake, [create_df(spark, PURCHASES)], clock)
    with patch("cupel.sources.table.OWN_FILES", "part-of-a-later-run"):
        remaining_dirs = erase_customers(lake, create_df(spark, PURCHASES[:1]))
    assert len(remaining_dirs) == 3
    assert {
        str(path.parent) for path in find_files_containing("secret", lake.root)
    } == set(remaining_dirs)
