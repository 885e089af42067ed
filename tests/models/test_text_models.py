"""Test the text models trained on sentiment labels and on ratings. The reviews are synthetic."""

from itertools import product

import pytest

from cupel.models.rating import (
    flag_mismatches,
    filter_rated_reviews,
    train_rating_model,
)
from cupel.models.sentiment import (
    make_model_scorer,
    train_portable_sentiment_model,
    train_sentiment_model,
)
from cupel.models.text import TextClassifier
from cupel.sentiment.evaluation import get_labelled_examples
from cupel.sentiment.scorer import with_sentiment
from cupel.transactions import ID_COL, REVIEW_COL, SENTIMENT_COL
from tests.support.plans import get_query_plan
from tests.support.rows import (
    LABELLED_SCHEMA,
    create_df,
    collect_by_key,
    make_transaction,
    values,
)

SENTIMENT_PHRASES = {
    "is good": ("positive", 5),
    "is not bad": ("positive", 4),
    "is not good": (" NEGATIVE", 2),
    "is bad": ("negative", 1),
}
TRAINING_EXAMPLES = [
    make_transaction(review=f"The {part} {phrase}.", label=label, stars=stars)
    for part in ("lid", "strap", "hinge", "seal", "cable") * 4
    for phrase, (label, stars) in SENTIMENT_PHRASES.items()
]


def train_model(spark, rows):
    return train_sentiment_model(
        get_labelled_examples(create_df(spark, rows, LABELLED_SCHEMA))
    )


def predict_sentiment(spark, model, texts):
    df = create_df(spark, [make_transaction(review=text) for text in texts])
    return collect_by_key(
        with_sentiment(df, make_model_scorer(model)), REVIEW_COL, SENTIMENT_COL
    )


def test_model_handles_negation_before_and_after_reload(spark, tmp_path):
    held_out = {
        "The wheel is good.": "positive",
        "THE WHEEL IS NOT GOOD": "negative",
        "not bad": "positive",
        "wheel " * 5_000 + "is bad": "negative",
        " ": None,
        None: None,
    }
    model = train_model(
        spark,
        [
            *TRAINING_EXAMPLES,
            make_transaction(review=None, label="mixed"),
            make_transaction(label="unsure"),
        ],
    )
    assert model.classes == ["negative", "positive"]
    assert predict_sentiment(spark, model, held_out) == held_out

    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    assert (
        predict_sentiment(spark, TextClassifier.load(spark, model_dir), held_out)
        == held_out
    )


def test_filtering_on_label_does_not_repeat_tokenization(spark, lake):
    bronze_df = lake.bronze.overwrite(create_df(spark, [make_transaction()]))
    labelled_df = with_sentiment(
        bronze_df, make_model_scorer(train_model(spark, TRAINING_EXAMPLES))
    )
    filtered_df = labelled_df.filter(
        labelled_df[SENTIMENT_COL].eqNullSafe("negative")
    ).select(ID_COL)
    tokenization_counts = [
        get_query_plan(df).count("regexp_extract_all")
        for df in (labelled_df, filtered_df)
    ]
    assert tokenization_counts[0] == tokenization_counts[1]


@pytest.mark.parametrize(
    ("rows", "label"), [([], "neutral"), ([make_transaction(label="mixed")], "mixed")]
)
def test_predicts_constant_label_with_fewer_than_two_classes(
    spark, tmp_path, rows, label
):
    train_model(spark, rows).save(spark, str(tmp_path))
    assert predict_sentiment(
        spark, TextClassifier.load(spark, str(tmp_path)), ["any"]
    ) == {"any": label}


def test_flags_rating_review_mismatches_in_both_directions(spark):
    model = train_rating_model(
        filter_rated_reviews(
            create_df(spark, [*TRAINING_EXAMPLES, make_transaction(stars=99)])
        )
    )
    rows = [
        make_transaction(
            f"{adjective} {stars}", review=f"The lid is {adjective}.", stars=stars
        )
        for adjective in ("good", "bad")
        for stars in (1, 5)
    ]
    flags = collect_by_key(
        flag_mismatches(create_df(spark, rows), model), ID_COL, "is_mismatch"
    )
    assert flags == {"good 1": True, "good 5": False, "bad 1": False, "bad 5": True}


def test_expected_rating_defaults_to_three_without_training_data(spark):
    model = train_rating_model(create_df(spark, []))
    assert values(
        flag_mismatches(create_df(spark, [make_transaction()]), model),
        "expected_rating",
    ) == [3.0]


def test_portable_model_learns_words_from_labels(spark):
    rows = [
        make_transaction(review="Lovely lid", label="positive"),
        make_transaction(review="Dreadful lid", label="negative"),
    ]
    model = train_portable_sentiment_model(
        get_labelled_examples(create_df(spark, rows * 10, LABELLED_SCHEMA))
    )()
    assert model(["LOVELY!", "dreadful", "a lid"]) == [
        "positive",
        "negative",
        "neutral",
    ]


def test_portable_model_retains_rarest_word_in_large_vocabulary(spark):
    common_text = " ".join(map("".join, product("abcdefghijklm", repeat=4)))
    rows = [
        make_transaction(review=common_text, label=label)
        for label in ("positive", "negative")
    ] * 6
    rows += [make_transaction(review="zonk", label="negative")] * 5
    model = train_portable_sentiment_model(
        get_labelled_examples(create_df(spark, rows, LABELLED_SCHEMA))
    )()
    assert model(["zonk", "abcd"]) == ["negative", "neutral"]
