"""Test report queries against hand-calculated results on small synthetic datasets."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from cupel.queries import loads, monitoring, profiling, quarantine, revenue, sentiment
from cupel.transactions import AMOUNT_RULE, DATE_RULE, ID_RULE, SEMANTIC_RULE
from tests.support.odd_shop import UUID, SENTIMENT_WORDS
from tests.support.rows import (
    BRONZE_SCHEMA,
    LABELLED_SCHEMA,
    create_arrow_table,
    bag,
    make_transaction,
)

JANUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 3, 4))
MONEY_TYPE = "decimal(20,2)"


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on input rows, checks dtypes and returns the result."""

    def run_query(query, rows, expected_types):
        lexicon_table = create_arrow_table(
            SENTIMENT_WORDS, StructType.fromDDL("word string, kind string")
        )
        pq.write_table(lexicon_table, tmp_path / "sentiment_words.parquet")
        pq.write_table(
            create_arrow_table(rows, BRONZE_SCHEMA),
            tmp_path / "bronze_transactions.parquet",
        )
        pq.write_table(
            create_arrow_table(rows, LABELLED_SCHEMA),
            tmp_path / "labelled_transactions.parquet",
        )
        result_df = query(spark, str(tmp_path))
        assert " ".join(dtype for _, dtype in result_df.dtypes) == expected_types
        row_counts = bag(result_df)
        assert set(row_counts.values()) <= {1}
        return {
            tuple(round(v, 12) if isinstance(v, float) else v for v in row)
            for row in row_counts
        }

    return run_query


def test_arrival_lag_percentiles_are_exact_at_boundaries(report):
    lags = [0] * 8 + [3, 40, -1]
    rows = [make_transaction(day=str(MARCH - timedelta(lag))) for lag in lags] + [
        make_transaction(day=None, loaded="2025-04-30")
    ]
    assert report(
        loads.arrival_lag, rows, "date bigint bigint bigint bigint int int int"
    ) == {
        (MARCH, 0, 1, 8, 2, 3, 40, 40),
        (APRIL, 1, 0, 0, 0, None, None, None),
    }


def test_scorecard_distinguishes_null_category_from_subtotal(report):
    rows = [
        make_transaction(),
        make_transaction(),
        make_transaction(None, amount="0.00"),
        make_transaction(category=None, day="2026-01-01"),
    ]
    expected_types = "string string string bigint bigint bigint bigint bigint double"
    assert report(monitoring.quality_scorecard, rows, expected_types) == {
        ("both", "Toys", "Debit", 3, 1, 1, 0, 2, round(2 / 3, 12)),
        ("both", None, "Debit", 1, 0, 0, 1, 0, 0.0),
        ("category", "Toys", None, 3, 1, 1, 0, 2, round(2 / 3, 12)),
        ("category", None, None, 1, 0, 0, 1, 0, 0.0),
        ("payment", None, "Debit", 4, 1, 1, 1, 2, 0.5),
        ("total", None, None, 4, 1, 1, 1, 2, 0.5),
    }


def test_overlap_lists_every_pair_of_rules(report):
    rows = [
        make_transaction(None),
        make_transaction(None),
        make_transaction(None, amount=None),
        make_transaction(label="negative", stars=5),
        make_transaction(label="Negative", stars=5),
    ]
    actual = report(monitoring.rule_overlap, rows, "string string bigint bigint bigint")
    failure_counts = {
        ID_RULE: (3, 2),
        AMOUNT_RULE: (1, 0),
        DATE_RULE: (0, 0),
        SEMANTIC_RULE: (1, 1),
    }
    assert actual == {
        (rule, other_rule, *counts, int({rule, other_rule} == {ID_RULE, AMOUNT_RULE}))
        for rule, counts in failure_counts.items()
        for other_rule in failure_counts
        if other_rule != rule
    }


def test_profile_counts_code_points_and_compares_numbers_numerically(report):
    rows = [
        make_transaction("a", None, "", "-12.50", None, " ", "😀😀", 10),
        make_transaction("A", None, "\t", "9.00", None, "  ", None, 9),
        make_transaction("A", None, "\t", "100.00", None, None, None, None),
    ]
    assert report(
        profiling.column_profile,
        rows,
        "string bigint bigint bigint bigint int string string",
    ) == {
        ("transaction_id", 3, 0, 2, 0, 1, None, None),
        ("customer_id", 3, 3, 0, 0, None, None, None),
        ("product_category", 3, 0, 2, 1, 1, None, None),
        ("transaction_amount", 3, 0, 3, None, None, "-12.50", "100.00"),
        ("transaction_date", 3, 3, 0, None, None, None, None),
        ("payment_method", 3, 1, 2, 2, 2, None, None),
        ("customer_review", 3, 2, 1, 0, 2, None, None),
        ("star_rating", 3, 1, 2, None, None, "9", "10"),
    }


def test_convention_checks_require_full_match(report):
    transaction_id = f"TXN-00001-{UUID}"
    rows = [
        make_transaction(transaction_id, "CUST-0001", stars=5),
        make_transaction(None, None, None, payment=None, stars=None),
    ]
    rows += [
        make_transaction(
            f"{transaction_id}\n", "CUST-001", "toys", payment="Debit ", stars=-1
        )
    ] * 2
    assert report(profiling.convention_checks, rows, "string string bigint") == {
        ("transaction_id", f"{transaction_id}\n", 2),
        ("customer_id", "CUST-001", 2),
        ("product_category", "toys", 2),
        ("payment_method", "Debit ", 2),
        ("star_rating", "-1", 2),
    }


def test_drift_baseline_is_previous_non_empty_month(report):
    rows = [
        make_transaction(stars=1, loaded="2025-01-31"),
        *[make_transaction()] * 3,
        make_transaction(category=None),
    ]
    assert report(
        profiling.value_mix_drift, rows, "date string date double bigint"
    ) == {
        (MARCH, "product_category", JANUARY, 0.25, 1),
        (MARCH, "payment_method", JANUARY, 0.0, 0),
        (MARCH, "star_rating", JANUARY, 1.0, 1),
    }


def test_rollup_counts_distinct_customers_at_every_grain(report):
    rows = [
        make_transaction(),
        make_transaction(),
        make_transaction(payment=None),
        make_transaction(customer=None, day=None),
        make_transaction(amount="-1.00"),
    ]
    assert report(
        revenue.revenue_rollup,
        rows,
        f"string date string string {MONEY_TYPE} bigint bigint",
    ) == {
        ("payment", MARCH, "Toys", "Debit", 10, 1, 1),
        ("payment", MARCH, "Toys", None, 10, 1, 1),
        ("payment", None, "Toys", "Debit", 10, 1, 0),
        ("category", MARCH, "Toys", None, 20, 2, 1),
        ("category", None, "Toys", None, 10, 1, 0),
        ("month", MARCH, None, None, 20, 2, 1),
        ("month", None, None, None, 10, 1, 0),
        ("total", None, None, None, 30, 3, 1),
    }


def test_overstatement_normalizes_only_ascii_case_and_spaces_in_ids(report):
    rows = [
        make_transaction(key) for key in ("É1", "É1", " É1 ", "é1", "T1", "t1", "\tT1")
    ] + [make_transaction(loaded="2025-04-01"), make_transaction(day=None)]
    assert report(
        revenue.revenue_overstatement,
        rows,
        f"date {MONEY_TYPE} bigint {MONEY_TYPE} bigint {MONEY_TYPE}",
    ) == {
        (MARCH, 70, 7, 40, 4, 30),
        (None, 10, 1, 10, 1, 0),
    }


def test_semantic_rule_can_exclude_all_revenue_for_a_date(report):
    rows = [
        make_transaction(review="awful", stars=5, day=day)
        for day in (None, None, "2025-03-01")
    ]
    rows += [
        make_transaction(review="awful", stars=None),
        make_transaction(review="not awful", stars=5),
        make_transaction(review=None, stars=5),
    ]
    assert report(
        revenue.semantic_rule_impact, rows, f"date {MONEY_TYPE} bigint {MONEY_TYPE}"
    ) == {(None, 10, 1, 0), (MARCH, 40, 1, 30)}


def test_id_recovery_requires_exactly_one_valid_candidate(report):
    rows = [make_transaction(key, None) for key in (None, None, "A", "A")] + [
        make_transaction(key, "two") for key in (None, "A", "a")
    ]
    rows += [make_transaction(key, "refund", amount="-1.00") for key in (None, "A")]
    assert report(
        quarantine.missing_id_recovery,
        rows,
        "string string decimal(10,2) date string bigint bigint string",
    ) == {
        (None, "Toys", 10, MARCH, "Debit", 2, 1, "A"),
        ("two", "Toys", 10, MARCH, "Debit", 1, 2, None),
        ("refund", "Toys", -1, MARCH, "Debit", 1, 0, None),
    }


def test_only_strictly_later_resend_resolves_quarantined_id(report):
    first_load_ts = datetime(2025, 12, 1, 23)
    resend_ts = datetime(2025, 12, 2, 1)
    rows = [
        make_transaction(key, amount=None, loaded=str(first_load_ts))
        for key in ("", "", "same load", None)
    ]
    rows += [
        make_transaction("", loaded=str(resend_ts)),
        make_transaction("", loaded="2025-12-09"),
        make_transaction("same load", loaded=str(first_load_ts)),
    ]
    assert report(
        quarantine.quarantine_resolved_by_resend,
        rows,
        "string bigint timestamp_ntz timestamp_ntz int",
    ) == {
        ("", 2, first_load_ts, resend_ts, 1),
        ("same load", 1, first_load_ts, None, 30),
    }
    assert report(quarantine.quarantine_backlog, rows, "date bigint bigint bigint") == {
        (first_load_ts.date(), 2, 0, 2),
        (resend_ts.date(), 0, 1, 1),
    }


def test_top_100_customers_break_ties_by_code_point(report):
    tied_customers = [f"C{i:03d}" for i in range(98)] + ["ｚ", "😀"]
    rows = [
        make_transaction(customer=customer_id, amount=None)
        for customer_id in (*tied_customers, None)
    ] + [make_transaction(customer="blameless")]
    rows += [
        make_transaction(None, "worst", amount="1.50"),
        make_transaction(None, "worst", amount="-9.00"),
        make_transaction(customer="worst"),
    ]
    assert report(
        quarantine.top_quarantined_customers,
        rows,
        f"string int bigint bigint {MONEY_TYPE}",
    ) == {
        ("worst", 1, 3, 2, Decimal("1.50")),
        *(
            (customer_id, rank, 1, 1, 0)
            for rank, customer_id in enumerate(tied_customers[:99], start=2)
        ),
    }


def test_label_shares_are_computed_per_category_and_rating(report):
    rows = [
        make_transaction(review=text) for text in ("good", "GOOD", "never so good", " ")
    ] + [make_transaction(category=None, stars=None)]
    assert report(
        sentiment.sentiment_by_rating, rows, "string int string bigint double"
    ) == {
        ("Toys", 3, "positive", 2, 0.5),
        ("Toys", 3, "negative", 1, 0.25),
        ("Toys", 3, None, 1, 0.25),
        (None, None, "neutral", 1, 1.0),
    }


def test_confusion_matrix_normalizes_human_labels_and_includes_zero_counts(report):
    rows = [
        make_transaction(review="awful", label=" Mixed ", stars=stars)
        for stars in (5, 5, None)
    ]
    rows += [
        make_transaction(review=" ", label="mixed"),
        make_transaction(review="awful", label="meh"),
    ]
    actual = report(
        sentiment.sentiment_wordlist_evaluation, rows, "string string bigint bigint"
    )
    assert ("mixed", "negative", 3, 2) in actual
    assert Counter(row[2:] for row in actual) == {(3, 2): 1, (0, 0): 11}


def test_word_weights_require_at_least_five_reviews(report):
    rows = [make_transaction(review="Good good lid four", label="positive")] * 4
    rows += [
        make_transaction(review="lid not good", label="negative"),
        make_transaction(review="lid", label="negative"),
        make_transaction(review="four", label="mixed"),
    ]
    assert report(
        sentiment.sentiment_word_weights, rows, "string bigint bigint double string"
    ) == {
        ("good", 4, 1, round(math.log(5 * 4 / (2 * 6)), 12), "positive"),
        ("lid", 4, 2, round(math.log(5 * 4 / (3 * 6)), 12), None),
    }
