"""Tests for the silver stage."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cupel import Policy, promote
from cupel.operators.metrics import DUPLICATES_REMOVED, FAILED_COUNT, RULE_NAME
from cupel.operators.validation import union_layers
from cupel.sentiment.scorer import expression_scorer
from cupel.sources.table import MissingTableError
from cupel.transactions import (
    CUSTOMER_COL,
    ID_COL,
    LOAD_TS_COL,
    METRICS_TS_COL,
    REVIEW_COL,
    SEMANTIC_RULE,
    SENTIMENT_COL,
    SILVER_TS_COL,
)
from tests.support.faults import (
    INJECTED_FAILURE_MESSAGE,
    inject_failure,
    inject_transient_failure,
)
from tests.support.odd_shop import generate_edge_case_transactions
from tests.support.rows import (
    CORE_SCHEMA,
    bag,
    create_df,
    collect_by_key,
    make_transaction,
    values,
)

RELOADED_TRANSACTIONS = [
    make_transaction(loaded="2025-03-02"),
    make_transaction(loaded="2025-03-01"),
]


def test_missing_bronze_table_raises(lake):
    with pytest.raises(MissingTableError, match="bronze"):
        promote(lake)


def test_no_scorer_yields_null_labels_and_zero_semantic_failures(spark, lake, clock):
    bronze_df = create_df(
        spark, [make_transaction(review="Awful.", stars=5)]
    ).withColumn(SENTIMENT_COL, F.lit("negative"))
    outputs = promote(lake, clock, bronze=bronze_df)
    assert values(outputs.silver, SENTIMENT_COL) == [None]
    assert (
        collect_by_key(outputs.dq_metrics, RULE_NAME, FAILED_COUNT)[SEMANTIC_RULE] == 0
    )


def test_rerun_overwrites_rows_and_timestamps(spark, lake):
    lake.bronze.append(create_df(spark, RELOADED_TRANSACTIONS))
    first_timestamps = values(promote(lake).silver, SILVER_TS_COL)
    outputs = promote(lake)
    second_timestamps = values(outputs.silver, SILVER_TS_COL)
    assert (
        first_timestamps[0]
        == first_timestamps[1]
        < second_timestamps[0]
        == second_timestamps[1]
    )
    assert values(outputs.dq_metrics, METRICS_TS_COL) == [second_timestamps[0]] * 5


def test_clock_defaults_to_current_date(spark, lake):
    dates_by_id = {
        key: str(date.today() + timedelta(offset))
        for key, offset in (("old", -2), ("new", 2))
    }
    outputs = promote(
        lake,
        bronze=create_df(
            spark, [make_transaction(key, day=day) for key, day in dates_by_id.items()]
        ),
    )
    assert (values(outputs.silver, ID_COL), values(outputs.quarantine, ID_COL)) == (
        ["old"],
        ["new"],
    )


def test_dedup_ignoring_load_timestamp_keeps_earliest_row(spark, lake, clock):
    outputs = promote(
        lake,
        clock,
        Policy(ignore=[LOAD_TS_COL]),
        create_df(spark, RELOADED_TRANSACTIONS),
    )
    assert values(outputs.silver, LOAD_TS_COL) == [datetime(2025, 3, 1)]
    assert (
        collect_by_key(outputs.dq_metrics, RULE_NAME, FAILED_COUNT)[DUPLICATES_REMOVED]
        == 1
    )


def test_narrower_input_overwrites_silver_and_quarantine_schemas(spark, lake, clock):
    promote(lake, clock, bronze=create_df(spark, [make_transaction()]))
    outputs = promote(
        lake, clock, bronze=create_df(spark, [make_transaction()], CORE_SCHEMA)
    )
    assert outputs.silver.columns == [*CORE_SCHEMA.names, SILVER_TS_COL]
    assert outputs.quarantine.columns == [*CORE_SCHEMA.names, "dq_failure_reason"]
    assert SEMANTIC_RULE not in values(outputs.dq_metrics, RULE_NAME)


def test_failed_run_preserves_existing_layers(spark, lake, clock):
    promote(
        lake,
        clock,
        bronze=create_df(
            spark,
            [make_transaction(customer="old"), make_transaction(None, customer="old")],
        ),
    )
    with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
        promote(
            lake,
            clock,
            bronze=inject_failure(create_df(spark, [make_transaction(customer="new")])),
        )
    for layer in (lake.silver, lake.quarantine):
        assert values(layer.read(), CUSTOMER_COL) == ["old"]


def test_task_retries_do_not_change_outputs(spark, lake, clock):
    bronze_df = lake.bronze.overwrite(
        create_df(spark, generate_edge_case_transactions()).coalesce(2)
    )
    expected = [bag(df) for df in promote(lake, clock)]
    assert (
        list(map(bag, promote(lake, clock, bronze=inject_transient_failure(bronze_df))))
        == expected
    )


def test_outputs_are_consistent_with_nondeterministic_scorer(spark, lake, clock):
    def assign_random_label(_text):
        random_value = F.expr("reflect('java.lang.Math', 'random')").cast("double")
        return F.when(random_value < 0.5, "negative").otherwise("positive")

    rows = [
        make_transaction(f"T{n}", review=f"text {n % 40}", stars=5) for n in range(200)
    ]
    policy = Policy(expression_scorer("coin", assign_random_label))
    silver_df, quarantine_df, metrics_df = promote(
        lake, clock, policy, create_df(spark, rows)
    )
    combined_df = union_layers(silver=silver_df, quarantine=quarantine_df)
    assert values(combined_df, ID_COL) == sorted(row[ID_COL] for row in rows)
    assert len(bag(combined_df, REVIEW_COL, SENTIMENT_COL)) == 40
    assert set(values(silver_df, SENTIMENT_COL)) == {"positive"}
    assert set(values(quarantine_df, SENTIMENT_COL)) == {"negative"}
    assert (
        collect_by_key(metrics_df, RULE_NAME, FAILED_COUNT)[SEMANTIC_RULE]
        == quarantine_df.count()
    )
