"""Queries for review sentiment classification using word lists and trained models."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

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
from cupel.operators.validation import union_layers, with_failure_reasons
from cupel.plans.policy import Policy
from cupel.plans.silver import promote
from cupel.queries import shop, sql
from cupel.sentiment import evaluation
from cupel.sentiment.evaluation import PREDICTED_LABEL_COL, TRUE_LABEL_COL
from cupel.sentiment.external import Model, batch_model_scorer
from cupel.sentiment.scorer import with_sentiment
from cupel.sentiment.store import label_new_texts
from cupel.sentiment.wordlist import with_scores
from cupel.sources.scratch import materialize, new_scratch_path
from cupel.transactions import DATE_COL, ID_COL, RATING_COL, REVIEW_COL, SILVER_TS_COL


def review_sentiment_wordlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word-list sentiment score and label for every review in bronze."""
    reviews_df = shop.bronze(spark, data_dir).select(ID_COL, REVIEW_COL)
    return with_scores(reviews_df, shop.read_word_list(spark, data_dir))


REVIEW_SCORES_SQL = f"""
    SELECT transaction_id, customer_review, sentiment_score, customer_review_sentiment
    FROM {sql.with_word_list_labels("bronze_transactions")}
"""


def sentiment_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate labels and ratings, including mismatches the one-way rule does not flag."""
    labelled_df = with_sentiment(
        shop.bronze(spark, data_dir), shop.build_word_list_scorer(spark, data_dir)
    )
    return evaluation.count_labels_by_rating(labelled_df)


LABELS_BY_RATING_SQL = f"""
    SELECT product_category, star_rating, customer_review_sentiment, count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY product_category, star_rating)
               AS share_of_rating
    FROM {sql.with_word_list_labels("bronze_transactions")} GROUP BY 1, 2, 3
"""


def sentiment_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label store after two incremental runs: the earlier loads, then all loads."""
    bronze_df = shop.bronze(spark, data_dir)
    scorer = shop.build_word_list_scorer(spark, data_dir)
    label_store = shop.create_scratch_lake(spark).labels(scorer.name)
    label_new_texts(
        label_store, bronze_df.filter(shop.loaded_before(shop.HALF_YEAR_START)), scorer
    )
    label_new_texts(label_store, bronze_df, scorer)
    return label_store.read()


STORED_LABELS_SQL = f"""
    SELECT customer_review, customer_review_sentiment,
           CASE WHEN min(_bronze_insert_ts) < TIMESTAMP '2025-07-01' THEN 1 ELSE 2 END
               AS labelled_in_run
    FROM {sql.with_word_list_labels("bronze_transactions")}
    WHERE customer_review_sentiment IS NOT NULL GROUP BY 1, 2
"""


def sentiment_wordlist_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of word-list vs. human labels, with five-star counts per cell."""
    scorer = shop.build_word_list_scorer(spark, data_dir)
    predictions_df = with_sentiment(
        _load_labelled_examples(spark, data_dir), scorer, label=PREDICTED_LABEL_COL
    )
    return evaluation.compute_confusion_counts(
        predictions_df, ["positive", "negative", "neutral"]
    )


CONFUSION_COUNTS_SQL = f"""
    SELECT true_label, predicted_label, count(customer_review) AS example_count,
           count(*) FILTER (star_rating = 5) AS five_star_count
    FROM (
        SELECT true_label, unnest(['positive', 'negative', 'neutral']) AS predicted_label
        FROM unnest(['positive', 'negative', 'neutral', 'mixed']) truths(true_label)
    )
    LEFT JOIN (
        SELECT *, customer_review_sentiment AS predicted_label
        FROM {sql.with_word_list_labels(sql.LABELLED_EXAMPLES)}
    ) USING (true_label, predicted_label)
    GROUP BY 1, 2
"""


def sentiment_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's sentiment weight alongside its classification in the word list."""
    word_list_df = shop.read_word_list(spark, data_dir).withColumnRenamed(
        "kind", "listed_kind"
    )
    return evaluation.compute_word_weights(
        _load_labelled_examples(spark, data_dir)
    ).join(word_list_df, "word", "left")


WORD_WEIGHTS_SQL = f"""
    WITH examples AS (SELECT * FROM {sql.LABELLED_EXAMPLES}),
    counts AS (
        SELECT word, count(*) FILTER (true_label = 'positive') AS positive_reviews,
               count(*) FILTER (true_label = 'negative') AS negative_reviews
        FROM (SELECT true_label, unnest(list_distinct({sql.REVIEW_TOKENS})) AS word FROM examples)
        GROUP BY 1 HAVING positive_reviews + negative_reviews >= 5
    )
    SELECT counts.*, ln(
        (positive_reviews + 1) * (SELECT count(*) + 2 FROM examples WHERE true_label = 'negative')
        / (negative_reviews + 1) / (SELECT count(*) + 2 FROM examples WHERE true_label = 'positive')
    ) AS weight, kind AS listed_kind
    FROM counts LEFT JOIN sentiment_words USING (word)
"""


def sentiment_model_holdout(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Hold out the last six months of examples, train on the rest, and predict on the holdout set.

    The model is saved for ``TextClassifier.load`` to ``model_path``, or a scratch path by default.
    """
    examples_df = _load_labelled_examples(spark, data_dir)
    is_holdout = F.coalesce(F.col(DATE_COL) >= shop.HALF_YEAR_START, F.lit(False))
    model = train_sentiment_model(examples_df.filter(~is_holdout))
    model.save(spark, model_path or new_scratch_path(spark, "sentiment-model"))
    holdout_df = examples_df.filter(is_holdout).select(
        ID_COL, REVIEW_COL, TRUE_LABEL_COL
    )
    return with_sentiment(
        holdout_df, make_model_scorer(model), label=PREDICTED_LABEL_COL
    )


def silver_promote_learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver with a trained model and return all bronze rows with labels and failure reasons."""
    scorer = make_model_scorer(
        train_sentiment_model(_load_labelled_examples(spark, data_dir))
    )
    labelled_df = materialize(
        with_sentiment(shop.bronze(spark, data_dir), scorer), "labelled"
    )
    policy = Policy(keeps_labels=True)
    promote(shop.create_scratch_lake(spark), shop.clock(spark), policy, labelled_df)
    return with_failure_reasons(labelled_df, policy.rules(shop.TODAY))


def sentiment_external_model(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], Model] | None = None,
    concurrency: int | None = None,
) -> DataFrame:
    """Return silver and quarantine after labelling each distinct review once with a Python model.

    If ``load_model`` is omitted, a small model trained on human labels from other purchases is used
    instead of the caller's language model. ``concurrency`` limits how many tasks call it at once.
    """
    bronze_df = shop.bronze(spark, data_dir)
    load_model = load_model or train_portable_sentiment_model(
        _load_labelled_examples(spark, data_dir)
    )
    policy = Policy(batch_model_scorer("external", load_model, concurrency=concurrency))
    outputs = promote(
        shop.create_scratch_lake(spark), shop.clock(spark), policy, bronze_df
    )
    return union_layers(
        silver=outputs.silver.drop(SILVER_TS_COL), quarantine=outputs.quarantine
    )


def rating_from_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for the last six months of reviews with a model trained on earlier loads."""
    rated_df = filter_rated_reviews(shop.bronze(spark, data_dir))
    is_training_row = shop.loaded_before(shop.HALF_YEAR_START)
    model = train_rating_model(rated_df.filter(is_training_row))
    return flag_mismatches(
        rated_df.filter(~is_training_row).select(ID_COL, REVIEW_COL, RATING_COL), model
    )


def _load_labelled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.get_labelled_examples(shop.labelled(spark, data_dir))
