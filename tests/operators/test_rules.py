"""Tests for validation rule evaluation and for selecting the rules that apply to a table."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cupel.operators.rules import (
    MissingColumnError,
    Rule,
    get_applicable_rules,
    not_future,
    not_null,
    positive,
    sql_rule,
)
from cupel.operators.validation import FAILURE_REASON_COL, with_failure_reasons
from cupel.transactions import transaction_rules
from tests.support.rows import (
    CORE_SCHEMA,
    LABELLED_SCHEMA,
    TODAY,
    create_df,
    make_transaction,
)

ID_RULE = "transaction_id_not_null"
AMOUNT_RULE = "transaction_amount_positive"
DATE_RULE = "transaction_date_not_future"
SEMANTIC_RULE = "SEMANTIC_RATING_MISMATCH"


def evaluate_rule(spark, rule, data_type, inputs):
    df = create_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [fails for (fails,) in df.select(rule.fails).collect()]


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({}, None),
        ({"key": None}, ID_RULE),
        ({"key": ""}, None),
        ({"amount": None}, AMOUNT_RULE),
        ({"amount": "0.00"}, AMOUNT_RULE),
        ({"amount": "-0.01"}, AMOUNT_RULE),
        ({"amount": "0.01"}, None),
        ({"day": "2026-01-01"}, DATE_RULE),
        ({"day": "2025-12-31"}, None),
        ({"day": None}, None),
        ({"label": "negative", "stars": 5}, SEMANTIC_RULE),
        ({"label": "negative", "stars": 4}, None),
        ({"label": "negative", "stars": None}, None),
        ({"label": "Negative", "stars": 5}, None),
        ({"label": None, "stars": 5}, None),
        ({"label": "positive", "stars": 1}, None),
        (
            {
                "key": None,
                "amount": "-1.00",
                "day": "2030-01-01",
                "label": "negative",
                "stars": 5,
            },
            f"{ID_RULE}; {AMOUNT_RULE}; {DATE_RULE}; {SEMANTIC_RULE}",
        ),
    ],
    ids=str,
)
def test_transaction_failure_reason(spark, changes, reason):
    df = create_df(spark, [make_transaction(**changes)], LABELLED_SCHEMA)
    assert (
        with_failure_reasons(df, transaction_rules(TODAY)).first()[FAILURE_REASON_COL]
        == reason
    )


def test_semantic_rule_requires_rating_and_sentiment_columns(spark):
    def get_rule_names(df):
        return [
            rule.name for rule in get_applicable_rules(transaction_rules(TODAY), df)
        ]

    labelled_df = create_df(spark, [], LABELLED_SCHEMA)
    assert get_rule_names(labelled_df) == [
        ID_RULE,
        AMOUNT_RULE,
        DATE_RULE,
        SEMANTIC_RULE,
    ]
    assert get_rule_names(labelled_df.drop("star_rating")) == [
        ID_RULE,
        AMOUNT_RULE,
        DATE_RULE,
    ]
    assert get_rule_names(labelled_df.drop("customer_review_sentiment")) == [
        ID_RULE,
        AMOUNT_RULE,
        DATE_RULE,
    ]


def test_required_rule_raises_on_missing_column(spark):
    with pytest.raises(MissingColumnError, match="transaction_date"):
        get_applicable_rules(
            transaction_rules(TODAY),
            create_df(spark, [], CORE_SCHEMA).drop("transaction_date"),
        )


def test_rule_names_must_be_unique_and_exclude_reason_separator(spark):
    with pytest.raises(ValueError, match="name"):
        not_null("one; two", "x")
    with pytest.raises(ValueError, match="two rules"):
        get_applicable_rules(
            [not_null("same", "x"), positive("same", "x")],
            create_df(spark, [], "x int"),
        )


def test_nan_is_not_positive(spark):
    inputs = [float("nan"), -0.0, None, 1e-300, float("inf")]
    expected = [True, True, True, False, False]
    assert evaluate_rule(spark, positive("r", "x"), "double", inputs) == expected


def test_not_future_compares_timestamps_by_date(spark):
    inputs = [datetime(2025, 12, 31, 23, 59), datetime(2026, 1, 1)]
    rule = not_future("r", "x", TODAY)
    assert evaluate_rule(spark, rule, "timestamp_ntz", inputs) == [False, True]


@pytest.mark.parametrize("null_fails", [True, False])
def test_custom_rule_respects_null_fails(spark, null_fails):
    column_rule = Rule("r", F.col("x") > 5, ["x"], null_fails)
    for rule in (column_rule, sql_rule("r", "x > 5", ["x"], null_fails)):
        assert evaluate_rule(spark, rule, "int", [5, 6, None]) == [
            False,
            True,
            null_fails,
        ]
