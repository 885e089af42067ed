"""Evaluate sentiment labels against human labels and star ratings."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.functions.text import has_text, words
from cupel.sentiment.scorer import LABELS
from cupel.transactions import CATEGORY_COL, RATING_COL, REVIEW_COL, SENTIMENT_COL

TRUE_LABEL_COL = "true_label"
PREDICTED_LABEL_COL = "predicted_label"


def get_labelled_examples(df: DataFrame) -> DataFrame:
    """Return rows with a review and a valid human label, normalized into ``true_label``."""
    return (
        df.withColumn(TRUE_LABEL_COL, F.lower(F.trim(SENTIMENT_COL)))
        .drop(SENTIMENT_COL)
        .filter(has_text(F.col(REVIEW_COL)) & F.col(TRUE_LABEL_COL).isin(*LABELS))
    )


def compute_confusion_counts(
    predictions_df: DataFrame, predicted_labels: Sequence[str] = LABELS
) -> DataFrame:
    """Count total and five-star examples per confusion matrix cell, including empty cells.

    Five-star examples predicted ``negative`` are those that the semantic rule would quarantine.
    """

    def build_cell(true_label: str, predicted_label: str) -> Column:
        is_in_cell = (F.col(TRUE_LABEL_COL) == true_label) & (
            F.col(PREDICTED_LABEL_COL) == predicted_label
        )
        return F.struct(
            F.lit(true_label).alias(TRUE_LABEL_COL),
            F.lit(predicted_label).alias(PREDICTED_LABEL_COL),
            total("examples", where=is_in_cell).alias("example_count"),
            total("five_stars", where=is_in_cell).alias("five_star_count"),
        )

    return (
        predictions_df.groupBy(TRUE_LABEL_COL, PREDICTED_LABEL_COL)
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col(RATING_COL) == 5).alias("five_stars"),
        )
        .agg(
            F.array(
                *(build_cell(*pair) for pair in product(LABELS, predicted_labels))
            ).alias("cells")
        )
        .select(F.inline("cells"))
    )


def count_labels_by_rating(labelled_df: DataFrame) -> DataFrame:
    """Count rows per category, rating and label, with each label's share of its category and rating."""
    group_total = F.sum("row_count").over(Window.partitionBy(CATEGORY_COL, RATING_COL))
    return (
        labelled_df.groupBy(CATEGORY_COL, RATING_COL, SENTIMENT_COL)
        .agg(F.count("*").alias("row_count"))
        .withColumn("share_of_rating", F.col("row_count") / group_total)
    )


def compute_word_weights(
    examples_df: DataFrame,
    min_reviews: int = 5,
    terms: Callable[[Column], Column] = words,
) -> DataFrame:
    """Compute each word's smoothed log ratio of document frequency in positive vs. negative examples."""
    is_positive = F.col(TRUE_LABEL_COL) == "positive"
    polar_df = examples_df.filter(F.col(TRUE_LABEL_COL).isin("positive", "negative"))
    class_ratio = polar_df.agg(
        (F.count_if(~is_positive) + 2) / (F.count_if(is_positive) + 2)
    ).scalar()
    positive_count = F.col("positive_reviews")
    negative_count = F.col("negative_reviews")
    return (
        polar_df.select(
            TRUE_LABEL_COL,
            F.explode(F.array_distinct(terms(F.col(REVIEW_COL)))).alias("word"),
        )
        .groupBy("word")
        .agg(
            F.count_if(is_positive).alias("positive_reviews"),
            F.count_if(~is_positive).alias("negative_reviews"),
        )
        .filter(positive_count + negative_count >= min_reviews)
        .withColumn(
            "weight", F.log((positive_count + 1) / (negative_count + 1) * class_ratio)
        )
    )
