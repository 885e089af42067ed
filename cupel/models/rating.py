"""Predict a rating from review text, using star ratings as labels in place of human annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import has_text
from cupel.models.text import TextClassifier
from cupel.transactions import RATING_COL, REVIEW_COL

RATINGS = (1, 2, 3, 4, 5)
MIDDLE_RATING = 3


def filter_rated_reviews(df: DataFrame) -> DataFrame:
    """Return the rows that have review text and a valid rating."""
    return df.filter(has_text(F.col(REVIEW_COL)) & F.col(RATING_COL).isin(*RATINGS))


def train_rating_model(rated_df: DataFrame) -> TextClassifier:
    """Train on the output of ``filter_rated_reviews``. With no rows, the model predicts 3 stars."""
    return TextClassifier.train(
        rated_df, REVIEW_COL, RATING_COL, RATINGS, default=MIDDLE_RATING
    )


def flag_mismatches(
    rated_df: DataFrame, model: TextClassifier, max_gap: float = 2.0
) -> DataFrame:
    """Add ``expected_rating`` and flag actual ratings that differ from it by over ``max_gap``."""
    scored_df = model.with_expectation(rated_df, F.col(REVIEW_COL), "expected_rating")
    gap = F.abs(F.col("expected_rating") - F.col(RATING_COL))
    return scored_df.withColumn("is_mismatch", gap > max_gap)
