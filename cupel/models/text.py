"""A naive Bayes text classifier using unigram and bigram features.

Training uses a single aggregation: terms are counted per class on the map side, so only the counts
are shuffled. Terms are hashed into a fixed number of features, which bounds the model size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import column, let
from cupel.functions.text import WORD_PATTERN, words
from cupel.sources.files import HadoopFileSystem
from cupel.sources.scratch import materialize

NUM_FEATURES = 2**16
SMOOTHING = 0.1

# Match words and single symbols such as "!" or an emoji, which also convey sentiment.
TOKEN_PATTERN = WORD_PATTERN + r"|[^\p{L}\p{N}\s]"

# Prepended to every text, so its count per class equals that class's number of training examples.
START_TOKEN_HASH = 0


@dataclass(frozen=True)
class TextClassifier:
    """A classifier over the ``classes`` seen in training. ``bayes`` is None with fewer than two."""

    classes: list[str] | list[int]
    bayes: NaiveBayesModel | None

    @classmethod
    def train(
        cls,
        training_df: DataFrame,
        text_col: str,
        label_col: str,
        classes: Sequence[str] | Sequence[int],
        default: str | int,
        num_features: int = NUM_FEATURES,
    ) -> TextClassifier:
        """Train a classifier for ``classes``. With no examples, it always predicts ``default``."""
        term_counts = materialize(
            training_df.filter(column(label_col).isin(*classes))
            .select(
                column(label_col).alias("class"),
                F.explode(_extract_term_hashes(column(text_col))).alias("term"),
            )
            .groupBy("class", "term")
            .count(),
            "term-counts",
        )
        seen_classes = sorted(
            row["class"]
            for row in term_counts.filter(F.col("term") == START_TOKEN_HASH).collect()
        )
        if len(seen_classes) < 2:
            return cls(seen_classes or [default], None)
        # For naive Bayes, one count-weighted example per term and class is equivalent to the full set.
        weighted_df = term_counts.select(
            (F.array_position(F.lit(seen_classes), F.col("class")) - 1).alias("label"),
            F.array("term").alias("_terms"),
            "count",
        )
        estimator = NaiveBayes(
            featuresCol="_features",
            weightCol="count",
            smoothing=SMOOTHING,
            rawPredictionCol="_evidence",
            predictionCol="",
            probabilityCol="",
        )
        return cls(
            seen_classes, estimator.fit(_with_features(weighted_df, num_features))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TextClassifier:
        classes = HadoopFileSystem(spark, folder).read_json(f"{folder}/classes.json")[
            "classes"
        ]
        return cls(
            classes,
            NaiveBayesModel.load(f"{folder}/bayes") if len(classes) > 1 else None,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. It cannot be loaded until the write is complete."""
        if self.bayes is not None:
            self.bayes.save(f"{folder}/bayes")
        HadoopFileSystem(spark, folder).create_json(
            f"{folder}/classes.json", {"classes": self.classes}
        )

    def with_class(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add a column with the most probable class of each text, without a shuffle."""

        def predict_class(log_probs: Column) -> Column:
            position = F.array_position(log_probs, F.array_max(log_probs))
            return F.element_at(F.lit(self.classes), position.cast("int"))

        return self._with_verdict(df, text, output_col, predict_class)

    def with_expectation(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        """Add a column with the probability-weighted mean of the numeric classes for each text."""

        def compute_expected_value(log_probs: Column) -> Column:
            # Naive Bayes treats overlapping terms as independent, so it is overconfident on long texts.
            temperature = F.sqrt(F.size("_terms"))
            weights = [
                F.exp((log_probs[index] - F.array_max(log_probs)) / temperature)
                for index in range(len(self.classes))
            ]
            mean = sum(
                value * weight for value, weight in zip(self.classes, weights)
            ) / sum(weights)
            return F.least(
                F.greatest(mean, F.lit(self.classes[0])), F.lit(self.classes[-1])
            )

        return self._with_verdict(df, text, output_col, compute_expected_value)

    def _with_verdict(
        self,
        df: DataFrame,
        text: Column,
        output_col: str,
        predict_fn: Callable[[Column], Column],
    ) -> DataFrame:
        """Add a column by applying ``predict_fn`` to the array of unnormalised class log-probabilities."""
        scored_df = df.withColumn("_terms", _extract_term_hashes(text))
        log_probs = F.lit([0.0])
        if self.bayes is not None:
            scored_df = self.bayes.transform(
                _with_features(scored_df, self.bayes.numFeatures)
            )
            log_probs = vector_to_array("_evidence")
        return scored_df.select(
            *map(column, df.columns), let(log_probs, predict_fn).alias(output_col)
        )


def _extract_term_hashes(text: Column) -> Column:
    """Return the distinct hashes of a text's unigrams and bigrams (such as "not good")."""

    def append_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda token, index: F.hash(token, F.get(tokens, index + 1))
        )
        return F.concat(tokens, bigrams)

    normalized_text = F.replace(F.coalesce(text, F.lit("")), F.lit("’"), F.lit("'"))
    hashes = F.transform(
        words(normalized_text, TOKEN_PATTERN), lambda token: F.hash(token)
    )
    return F.array_distinct(
        let(F.concat(F.lit([START_TOKEN_HASH]), hashes), append_bigrams)
    )


def _with_features(terms_df: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="_features", numFeatures=num_features
    )
    return hashing_tf.transform(terms_df)
