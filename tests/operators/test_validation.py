"""Tests for splitting a table into clean and quarantined rows."""

from collections import Counter

from hypothesis import example, given
from hypothesis import strategies as st

from cupel import quality_metrics, split
from cupel.operators.metrics import DUPLICATES_REMOVED, compute_metrics_from_split
from cupel.operators.rules import not_null, positive
from cupel.operators.validation import FAILURE_REASON_COL
from cupel.transactions import (
    AMOUNT_RULE,
    ID_COL,
    ID_RULE,
    RATING_COL,
    REVIEW_COL,
    SEMANTIC_RULE,
    SENTIMENT_COL,
    transaction_rules,
)
from tests.support.plans import get_query_plan
from tests.support.rows import (
    CORE_SCHEMA,
    LABELLED_SCHEMA,
    TODAY,
    bag,
    create_df,
    make_transaction,
    values,
)


def test_split_deduplicates_valid_rows_and_quarantines_invalid_rows(spark):
    rows = [
        make_transaction("A"),
        make_transaction(None),
        make_transaction("B", amount="-10.00"),
        make_transaction("A"),
    ]
    clean_df, quarantine_df = split(
        create_df(spark, rows, CORE_SCHEMA), transaction_rules(TODAY)
    )
    assert clean_df.schema == CORE_SCHEMA
    assert values(clean_df, ID_COL) == ["A"]
    assert bag(quarantine_df, ID_COL, FAILURE_REASON_COL) == {
        (None, ID_RULE): 1,
        ("B", AMOUNT_RULE): 1,
    }
    assert not quarantine_df.schema[FAILURE_REASON_COL].nullable


def test_quarantine_preserves_duplicates_and_original_values(spark):
    mismatched_review = {"review": "Snapped at once.", "stars": 5, "label": "negative"}
    rows = [
        make_transaction("A", stars=5, label="positive"),
        *[make_transaction("B", **mismatched_review)] * 2,
    ]
    clean_df, quarantine_df = split(
        create_df(spark, rows, LABELLED_SCHEMA), transaction_rules(TODAY)
    )
    assert values(clean_df, ID_COL) == ["A"]
    assert bag(
        quarantine_df, REVIEW_COL, RATING_COL, SENTIMENT_COL, FAILURE_REASON_COL
    ) == {(*mismatched_review.values(), SEMANTIC_RULE): 2}


def test_split_without_rules_quarantines_nothing(spark):
    clean_df, quarantine_df = split(
        create_df(spark, [make_transaction(None), make_transaction(None)]), []
    )
    assert (clean_df.count(), quarantine_df.count()) == (1, 0)


def test_split_supports_special_column_names_and_complex_types(spark):
    rows = [
        (1, [("k", 1)], [1]),
        (1, [("k", 1)], [1]),
        (1, [("k", 2)], [1]),
        (None, None, None),
    ]
    df = create_df(
        spark, rows, "`order.id` int, tags map<string,int>, `line numbers` array<int>"
    )
    clean_df, quarantine_df = split(df, [not_null("has_id", "order.id")])
    assert (clean_df.count(), quarantine_df.count()) == (2, 1)


def test_rule_predicates_are_pushed_down_and_quarantine_avoids_shuffle(spark, tmp_path):
    create_df(spark, [make_transaction()]).write.parquet(str(tmp_path / "rows"))
    clean_df, quarantine_df = split(
        spark.read.parquet(str(tmp_path / "rows")), transaction_rules(TODAY)
    )
    assert "GreaterThan(transaction_amount,0.00)" in get_query_plan(
        clean_df, "formatted"
    )
    assert get_query_plan(clean_df).count("Exchange") == 1
    assert "Exchange" not in get_query_plan(quarantine_df)


@given(
    st.lists(
        st.tuples(
            st.sampled_from([None, "", "a", "A"]), st.sampled_from([None, -1, 0, 1, 2])
        ),
        min_size=30,
    ),
    st.integers(1, 5),
)
@example([], 1)
def test_split_and_metrics_match_reference_implementation(spark, rows, partitions):
    def get_failed_rules(key, amount):
        return ["has_key"] * (key is None) + ["pays"] * (amount is None or amount <= 0)

    df = create_df(spark, rows, "key string, amount int").repartition(partitions)
    rules = [not_null("has_key", "key"), positive("pays", "amount")]
    clean_df, quarantine_df = split(df, rules)

    assert bag(clean_df) == Counter({row for row in rows if not get_failed_rules(*row)})
    assert bag(quarantine_df) == Counter(
        (*r, "; ".join(get_failed_rules(*r))) for r in rows if get_failed_rules(*r)
    )
    assert bag(split(clean_df, rules).clean) == bag(clean_df)

    failure_counts = {
        rule.name: sum(rule.name in get_failed_rules(*row) for row in rows)
        for rule in rules
    }
    expected = failure_counts | {DUPLICATES_REMOVED: len(rows) - len(set(rows))}
    assert dict(quality_metrics(df, rules).collect()) == expected
    assert (
        dict(
            compute_metrics_from_split(
                df, clean_df, quarantine_df, list(failure_counts)
            ).collect()
        )
        == expected
    )
