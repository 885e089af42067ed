"""Tests that estimates stay within their error bounds on inputs large enough to fill the sketches."""

import pytest
from pyspark.sql import functions as F

from cupel.operators import sketches
from tests.support.rows import create_df, collect_by_key

NUM_ROWS = 200_000


@pytest.fixture
def numbers(spark):
    return spark.range(NUM_ROWS, numPartitions=7)


def test_distinct_estimates_per_group_and_overall(numbers):
    df = numbers.selectExpr(
        "id % 2 AS half", "id div 2 AS shared", "NULL::string AS nothing"
    )
    measures = {
        "values": "shared",
        "nulls": "nothing",
        "rows": ["half", "shared", "nothing"],
    }
    estimates = collect_by_key(
        sketches.estimate_distinct_counts(df, "half", measures), "half", *measures
    )
    assert estimates[0] == pytest.approx((NUM_ROWS / 2, 0, NUM_ROWS / 2), rel=0.05)
    assert estimates[None] == pytest.approx((NUM_ROWS / 2, 0, NUM_ROWS), rel=0.05)


def test_empty_string_counts_as_distinct_value(spark):
    df = create_df(spark, [(1, ""), (1, " "), (1, None)], "day int, text string")
    assert (
        collect_by_key(
            sketches.estimate_distinct_counts(df, "day", {"n": "text"}), "day", "n"
        )[1]
        == 2
    )


def test_rolling_window_uses_calendar_days(spark):
    visits = [
        (0, "a"),
        (0, "b"),
        (27, "b"),
        (27, "c"),
        (28, "d"),
        (100, None),
        (None, "e"),
    ]
    df = create_df(spark, visits, "day int, who string").withColumn(
        "day", F.date_from_unix_date("day")
    )
    estimates_df = sketches.estimate_rolling_distinct_counts(
        df, "day", "who", {"one": 1, "many": 28}
    )
    assert collect_by_key(
        estimates_df.withColumn("day", F.unix_date("day")), "day", "one", "many"
    ) == {
        0: (2, 2),
        27: (2, 3),
        28: (1, 3),
        100: (0, 0),
    }


def test_quantiles_are_within_rank_error_bound(numbers):
    permuted_df = numbers.selectExpr(
        "'all' AS group", f"id * 7919 % {NUM_ROWS} + 1 AS rank"
    )
    quantiles = {"low": 0.01, "middle": 0.5, "high": 0.99}
    estimates = sketches.estimate_quantiles(
        permuted_df, "group", "rank", quantiles
    ).first()
    for name, quantile in quantiles.items():
        assert estimates[name] == pytest.approx(
            quantile * NUM_ROWS, abs=NUM_ROWS / 1000
        )


def test_finds_frequent_values_in_long_tailed_data(numbers):
    value_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 498 = 1 THEN 'just above'
                    WHEN id % 1008 = 2 THEN 'too rare' ELSE id::string END AS value"""
    df = numbers.selectExpr(value_expr, "NULL::string AS nothing")
    frequent_df = sketches.find_frequent_values(df, ["value", "nothing"], share=0.002)
    assert collect_by_key(
        frequent_df, "frequent_value", "estimated_count"
    ) == pytest.approx(
        {"": NUM_ROWS / 3, "just above": NUM_ROWS / 498}, abs=NUM_ROWS * 0.0005
    )
