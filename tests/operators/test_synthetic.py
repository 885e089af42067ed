"""Tests for synthetic transaction generation and defect injection."""

import re
import uuid
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from cupel.operators import synthetic
from cupel.operators.validation import FAILURE_REASON_COL, with_failure_reasons
from cupel.sentiment.scorer import with_sentiment
from cupel.sentiment.wordlist import english_word_list, word_list_scorer
from cupel.transactions import (
    AMOUNT_RULE,
    DATE_RULE,
    ID_RULE,
    RATING_COL,
    RECORD,
    SEMANTIC_RULE,
    SENTIMENT_COL,
    transaction_rules,
)
from tests.support.rows import TODAY, bag


def labelled(df):
    return with_sentiment(df, word_list_scorer(english_word_list(df.sparkSession)))


def test_values_cover_their_ranges_uniformly(spark):
    columns = synthetic.synthetic_transactions(spark, 20_000).toArrow().to_pydict()
    assert sorted(columns["row_index"]) == list(range(20_000))
    assert set(columns["customer_id"]) == {
        f"CUST-{number:04d}" for number in range(1, 501)
    }
    assert Decimal(5) <= min(columns["transaction_amount"]) < Decimal(6)
    assert Decimal(999) < max(columns["transaction_amount"]) <= Decimal(1000)
    assert min(columns["transaction_date"]) == date(2024, 1, 1)
    assert max(columns["transaction_date"]) == date(2025, 12, 31)
    combination_counts = Counter(
        zip(
            columns["product_category"],
            columns["payment_method"],
            columns["star_rating"],
        )
    )
    assert sorted(combination_counts.values()) == pytest.approx([200] * 100, rel=0.3)


def test_ids_contain_untruncated_row_index_and_uuid(spark):
    df = synthetic.synthetic_transactions(spark, 100_001).filter(
        "row_index IN (7, 100000)"
    )
    id_matches = [
        re.fullmatch(r"TXN-(\d+)-(.*)", row.transaction_id) for row in df.collect()
    ]
    assert [id_match[1] for id_match in id_matches] == ["00007", "100000"]
    assert all(
        str(uuid.UUID(id_match[2], version=4)) == id_match[2] for id_match in id_matches
    )


def test_rows_depend_only_on_index_and_seed(spark):
    baseline_rows = bag(synthetic.synthetic_transactions(spark, 50))
    assert baseline_rows <= bag(synthetic.synthetic_transactions(spark, 333))
    assert not baseline_rows & bag(synthetic.synthetic_transactions(spark, 50, seed=1))


def test_review_sentiment_matches_rating(spark):
    sentiment_counts = bag(
        labelled(synthetic.synthetic_transactions(spark, 500)),
        RATING_COL,
        SENTIMENT_COL,
    )
    assert sorted(sentiment_counts) == list(
        enumerate(["negative"] * 2 + ["neutral"] + ["positive"] * 2, 1)
    )


def test_rule_failures_match_injected_defects(spark):
    clean_df = synthetic.synthetic_transactions(spark, 1_900).select(*RECORD)
    dirty_df = labelled(synthetic.inject_defects(clean_df, TODAY))
    assert bag(
        with_failure_reasons(dirty_df, transaction_rules(TODAY)),
        "defect",
        FAILURE_REASON_COL,
    ) == {
        ("duplicate", None): 200,
        ("missing_id", ID_RULE): 100,
        ("negative_amount", AMOUNT_RULE): 200,
        ("future_date", DATE_RULE): 100,
        ("rating_mismatch", SEMANTIC_RULE): 100,
        ("none", None): 1_300,
    }
