"""Sentiment models trained on the shop's own data, as an alternative to a hosted model."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import words
from cupel.models.text import TextClassifier
from cupel.sentiment.evaluation import TRUE_LABEL_COL, compute_word_weights
from cupel.sentiment.external import Model
from cupel.sentiment.scorer import LABELS, Scorer
from cupel.transactions import REVIEW_COL

NUM_FEATURES = 2**20


def train_sentiment_model(examples_df: DataFrame) -> TextClassifier:
    """Train on the output of ``get_labelled_examples``. With no rows, the model predicts neutral."""
    return TextClassifier.train(
        examples_df, REVIEW_COL, TRUE_LABEL_COL, LABELS, default="neutral"
    )


def make_model_scorer(model: TextClassifier, name: str = "learned") -> Scorer:
    """Wrap a trained model in a ``Scorer``."""
    return Scorer(name, model.with_class, repeatable=True)


def train_portable_sentiment_model(
    examples_df: DataFrame, margin: float = 1.0
) -> Callable[[], Model]:
    """Train a pure-Python model for ``batch_model_scorer``, for when no language model is available.

    The model is naive Bayes on the positive and negative rows from ``get_labelled_examples``. Words
    are hashed into ``NUM_FEATURES`` buckets, and a text is ``neutral`` unless its absolute log odds
    exceed ``margin``.
    """

    def hash_words(text: Column) -> Column:
        return F.transform(
            words(text), lambda word: F.crc32(word.cast("binary")) % NUM_FEATURES
        )

    class_counts = (
        F.count_if(F.col(TRUE_LABEL_COL) == label) + 1
        for label in ("positive", "negative")
    )
    num_positive, num_negative = examples_df.agg(*class_counts).first()
    counts_df = compute_word_weights(examples_df, min_reviews=1, terms=hash_words)
    weights_table = counts_df.select(
        "word", _shrunk_log_ratio(num_positive, num_negative)
    ).toArrow()
    weights = dict(zip(*weights_table.to_pydict().values()))
    prior = math.log(num_positive / num_negative)
    find_words = re.compile(r"(?:[^\W\d_]+|')+").findall
    num_features = NUM_FEATURES

    def predict_label(text: str) -> str:
        buckets = sorted(
            {
                zlib.crc32(word.encode()) % num_features
                for word in find_words(text.lower())
            }
        )
        score = prior + sum(weights.get(bucket, 0.0) for bucket in buckets)
        return (
            "positive"
            if score > margin
            else "negative" if score < -margin else "neutral"
        )

    def load_model() -> Model:
        return lambda texts: [predict_label(text) for text in texts]

    return load_model


def _shrunk_log_ratio(num_positive: int, num_negative: int) -> Column:
    """Shrink a word's log frequency ratio by one standard error, so noise doesn't accumulate."""
    positive = F.col("positive_reviews")
    negative = F.col("negative_reviews")
    smoothing = 2 / (num_positive + num_negative)
    positive_rate = num_positive / (num_positive + num_negative)
    log_ratio = F.log(
        (positive / num_positive + smoothing) / (negative / num_negative + smoothing)
    )
    std_error = 1 / F.sqrt(
        (positive + negative) * positive_rate * (1 - positive_rate) + 1
    )
    return (
        F.signum(log_ratio) * F.greatest(F.abs(log_ratio) - std_error, F.lit(0))
    ).alias("weight")
