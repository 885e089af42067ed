"""Tests for rule failure counts, duplicate counts and failure spike detection."""

from datetime import date, timedelta

import pytest

from cupel import quality_metrics
from cupel.operators.metrics import DUPLICATES_REMOVED, failure_spikes
from cupel.operators.quarantine import reason_counts
from cupel.operators.rules import not_null
from cupel.operators.validation import filter_invalid_rows
from cupel.transactions import (
    AMOUNT_RULE,
    DATE_RULE,
    ID_COL,
    ID_RULE,
    LOAD_TS_COL,
    SEMANTIC_RULE,
    transaction_rules,
)
from tests.support.plans import get_query_plan
from tests.support.rows import (
    CORE_SCHEMA,
    LABELLED_SCHEMA,
    TODAY,
    create_df,
    make_transaction,
)


def collect_metrics(df, **options):
    return dict(quality_metrics(df, transaction_rules(TODAY), **options).collect())


def test_metrics_include_zero_counts_and_omit_inapplicable_rules(spark):
    df = create_df(
        spark,
        [
            make_transaction("A"),
            make_transaction(None),
            make_transaction("B", amount="-10.00"),
            make_transaction("A"),
        ],
        CORE_SCHEMA,
    )
    assert collect_metrics(df) == {
        ID_RULE: 1,
        AMOUNT_RULE: 1,
        DATE_RULE: 0,
        "duplicate_rows_removed": 1,
    }


def test_row_counts_once_per_failed_rule_with_one_combined_reason(spark):
    df = create_df(
        spark,
        [make_transaction(None, amount="-25.00", stars=5, label="negative")],
        LABELLED_SCHEMA,
    )
    failed_rules = {name for name, count in collect_metrics(df).items() if count == 1}
    assert failed_rules == {ID_RULE, AMOUNT_RULE, SEMANTIC_RULE}
    reasons_df = reason_counts(filter_invalid_rows(df, transaction_rules(TODAY)))
    assert dict(reasons_df.collect()) == {
        f"{ID_RULE}; {AMOUNT_RULE}; {SEMANTIC_RULE}": 1
    }


def test_duplicate_count_includes_invalid_rows(spark):
    assert (
        collect_metrics(create_df(spark, [make_transaction(None)] * 3))[
            DUPLICATES_REMOVED
        ]
        == 2
    )


def test_reloaded_row_is_duplicate_only_when_load_timestamp_is_ignored(spark):
    df = create_df(
        spark,
        [make_transaction(loaded="2025-03-01"), make_transaction(loaded="2025-03-02")],
    )
    assert collect_metrics(df)[DUPLICATES_REMOVED] == 0
    assert collect_metrics(df, ignore=[LOAD_TS_COL])[DUPLICATES_REMOVED] == 1


def test_duplicate_metric_name_is_reserved(spark):
    with pytest.raises(ValueError, match="taken"):
        quality_metrics(create_df(spark, []), [not_null(DUPLICATES_REMOVED, ID_COL)])


def test_metrics_are_computed_in_single_scan(spark, tmp_path):
    create_df(spark, [make_transaction()], LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert (
        get_query_plan(quality_metrics(df, transaction_rules(TODAY))).count("FileScan")
        == 1
    )


@pytest.mark.parametrize(
    ("days_earlier", "baseline", "today", "is_spike"),
    [
        (1, (100, 2), (100, 6), False),
        (1, (100, 2), (100, 7), True),
        (1, (100, 0), (100, 4), False),
        (28, (100, 0), (100, 5), True),
        (29, (100, 0), (100, 5), False),
        (1, (10**12, 10**11), (10**12, 3 * 10**11 + 1), True),
    ],
)
def test_spike_thresholds(spark, days_earlier, baseline, today, is_spike):
    day = date(2025, 3, 1)
    counts_df = create_df(
        spark,
        [(day - timedelta(days_earlier), "r", *baseline), (day, "r", *today)],
        "day date, rule_name string, row_count long, failed_record_count long",
    )
    results = failure_spikes(counts_df, "day").orderBy("day").collect()
    assert [row.is_spike for row in results] == [False, is_spike]
