"""Tests for word-list sentiment scoring and behavior shared by all scorers."""

from itertools import groupby

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cupel.functions.text import words
from cupel.sentiment.scorer import expression_scorer, with_sentiment
from cupel.sentiment.wordlist import (
    MAX_INLINE_WORDS,
    SCORE_COL,
    with_scores,
    word_list_scorer,
)
from cupel.transactions import REVIEW_COL, SENTIMENT_COL
from tests.support.plans import get_query_plan
from tests.support.rows import (
    CORE_SCHEMA,
    LABELLED_SCHEMA,
    create_df,
    collect_by_key,
    make_transaction,
    values,
)

WORD_KINDS = {
    "good": "positive",
    "bad": "negative",
    "not": "negator",
    "isn't": "negator",
}
TEXT_FRAGMENTS = [
    *WORD_KINDS,
    "GOOD",
    "Not",
    "very",
    "é",
    "İ",
    "Σ",
    "4",
    "'",
    "’",
    "😀",
    *" " * 8,
    ", ",
    "\n",
]


def create_reviews_df(spark, texts):
    return create_df(spark, [(text,) for text in texts], f"{REVIEW_COL} string")


def create_word_list_df(spark):
    return create_df(spark, list(WORD_KINDS.items()), "word string, kind string")


def tokenize_reference(text):
    groups = groupby(text, lambda char: char.isalpha() or char == "'")
    return ["".join(chars).lower() for is_word, chars in groups if is_word]


def compute_reference_score(text):
    if not text or not text.strip(" "):
        return None
    kinds = [WORD_KINDS.get(word) for word in tokenize_reference(text)]
    polarities = [{"positive": 1, "negative": -1}.get(kind, 0) for kind in kinds]
    return sum(
        -polarity if "negator" in kinds[max(index - 2, 0) : index] else polarity
        for index, polarity in enumerate(polarities)
    )


def test_labels_typical_reviews(spark):
    expected = {
        "Good!": "positive",
        "good, bad, BAD": "negative",
        "good but bad": "neutral",
        "isn't very good": "negative",
        "Not. Bad.": "positive",
        "not not good": "negative",
        "not at all good": "positive",
        "goodness": "neutral",
        "very " * 5_000 + "bad": "negative",
        "\t": "neutral",
        "  ": None,
        "": None,
        None: None,
    }
    labelled_df = with_sentiment(
        create_reviews_df(spark, expected), word_list_scorer(create_word_list_df(spark))
    )
    assert collect_by_key(labelled_df, REVIEW_COL, SENTIMENT_COL) == expected


@pytest.mark.parametrize("by_join", [False, True], ids=["in the plan", "joined"])
@settings(max_examples=3)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=150,
        unique=True,
    )
)
@example([None, "", " ", "!", "not " * 3 + "good " * 300])
def test_scores_match_reference_implementation(spark, by_join, texts):
    scored_df = with_scores(
        create_reviews_df(spark, texts), create_word_list_df(spark), by_join=by_join
    )
    assert collect_by_key(scored_df, REVIEW_COL, SCORE_COL) == {
        text: compute_reference_score(text) for text in texts
    }


def test_word_list_over_inline_limit_requires_by_join(spark):
    word_list_df = spark.range(MAX_INLINE_WORDS + 1).selectExpr(
        "string(id) AS word", "'negative' AS kind"
    )
    with pytest.raises(ValueError, match="by_join"):
        word_list_scorer(word_list_df)


def test_scoring_handles_special_entries_and_column_name_collisions(spark):
    entries = [
        ("good", "positive"),
        ("x\\", "positive"),
        ("')", "negative"),
        (None, "negator"),
    ]
    df = create_df(
        spark,
        [("good x", "bad", "Ohio")],
        f"{REVIEW_COL} string, word string, state string",
    )
    scored_df = with_scores(df, create_df(spark, entries, "word string, kind string"))
    assert values(scored_df, SCORE_COL) == [1]


def test_tokenizes_before_lowercasing(spark):
    texts = ["İyi ÜRÜN", "ΟΔΟΣ.Α", "café 𝐀b"]
    tokenized_df = create_reviews_df(spark, texts).withColumn(
        "words", words(F.col(REVIEW_COL))
    )
    assert collect_by_key(tokenized_df, REVIEW_COL, "words") == {
        text: tokenize_reference(text) for text in texts
    }


def test_scoring_plan_has_no_python_udf_or_shuffle(spark, lake):
    bronze_df = lake.bronze.overwrite(create_df(spark, [make_transaction()]))
    plan = get_query_plan(
        with_sentiment(bronze_df, word_list_scorer(create_word_list_df(spark)))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_custom_scorer_overwrites_existing_labels_and_skips_blank_reviews(spark):
    df = create_df(
        spark,
        [
            make_transaction(label="positive"),
            make_transaction(review=" ", label="positive"),
        ],
        LABELLED_SCHEMA,
    )
    labelled_df = with_sentiment(
        df, expression_scorer("gloomy", lambda _: F.lit("negative"))
    )
    assert (labelled_df.columns, values(labelled_df, SENTIMENT_COL)) == (
        LABELLED_SCHEMA.names,
        [None, "negative"],
    )


def test_returns_input_unchanged_without_review_column(spark):
    df = create_df(spark, [make_transaction()], CORE_SCHEMA)
    assert with_sentiment(df, word_list_scorer(create_word_list_df(spark))) is df
