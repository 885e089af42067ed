"""Toxicity detection by multiple-instance learning: train on document labels, score sentences.

A sentence's features are its words and their prefix stems. With ``z`` the sum of their weights, it
is toxic with probability ``(sigmoid(BIAS + z) - sigmoid(BIAS)) / (1 - sigmoid(BIAS))``. This is
exactly zero when no feature matches, so length alone cannot make a clean document look toxic. The
document score is the noisy-or of its sentence scores and a small leak term that accounts for label
noise. Training maximises the likelihood of the document labels under an elastic-net penalty.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm.arrays import (
    sizes_to_offsets,
    distinct,
    find_sorted,
    to_list_array,
    mix64,
    offsets_to_segment_ids,
    sum_segments,
    argsort_groups,
    is_run_start,
    to_struct_array,
)
from cupel.llm.documents import (
    MEGABYTE,
    sample_labelled_documents,
    ensure_parallelism,
    to_utf8_bytes,
)
from cupel.llm.tasks import ship_library, iter_text_blocks, make_text_udf
from cupel.llm.words import NOT_ALPHANUMERIC, is_any_of, read_leading_bytes, split_words
from cupel.sources.files import HadoopFileSystem
from cupel.sources.scratch import Workspace

SENTENCE_DELIMITERS = b".!?\n"
STEM_LENGTHS = range(3, 9)

TOXICITY_THRESHOLD = 0.3
BIAS = -2.0

# Toxic words tend to co-occur. An L1 penalty alone would keep one of them and zero out the rest.
LASSO, RIDGE = 0.3, 0.3
TRAINING_STEPS = 200

SENTENCE_SCHEMA = "struct<start: long, end: long, score: double, text: string>"
PREDICTION_SCHEMA = f"score double, sentences array<{SENTENCE_SCHEMA}>"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes (``cues``), their weights, and the leak term expressed as a hazard."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        max_rows: int = 50_000,
    ) -> ToxicityModel:
        """Train on the full text of up to ``max_rows`` documents from ``sample_labelled_documents``.

        If there are no positive labels, the model classifies nothing as toxic.
        """
        spark = docs.sparkSession
        with Workspace(spark, "toxicity") as workspace:
            sample_df = workspace.store(
                sample_labelled_documents(
                    ensure_parallelism(docs), labels, label_col, max_rows
                )
            )
            features = _select_features(sample_df)
            broadcast_features = spark.sparkContext.broadcast(features)

            def build_bags(texts: list[bytes]) -> dict:
                sentences = _Sentences(texts)
                sentence_ids, feature_ids = sentences.cues_among(
                    broadcast_features.value
                )
                offsets = np.searchsorted(sentence_ids, sentences.bounds)
                return {
                    "cues": to_list_array(feature_ids, offsets),
                    "opens": to_list_array(is_run_start(sentence_ids), offsets),
                }

            bag_col = make_text_udf(
                spark, build_bags, "cues array<long>, opens array<boolean>"
            )("text")
            bags_df = sample_df.select(
                "label", F.xxhash64("text").alias("order"), bag_col.alias("bag")
            )
            weights, leak = _train(
                bags_df.toArrow().sort_by("order").flatten(), len(features)
            )
        return cls(features[weights > 0], weights[weights > 0], leak)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        params = HadoopFileSystem(spark, path).read_json(path)
        return cls(
            np.array(params["cues"], np.uint64),
            np.array(params["weights"]),
            params["leak"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new JSON file."""
        params = {
            "cues": self.cues.tolist(),
            "weights": self.weights.tolist(),
            "leak": self.leak,
        }
        HadoopFileSystem(spark, path).create_json(path, params)

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``score``, ``toxic`` flag and flagged ``sentences``.

        Documents and sentences are flagged when they score at least ``threshold``. Each sentence
        has ``start`` and ``end`` offsets in UTF-8 bytes, a ``score`` and its ``text``. A null or
        empty text is scored by the leak term alone.
        """
        texts_df = ensure_parallelism(docs.select("doc_id", "text"))
        prediction = self._verdict(docs.sparkSession, threshold).alias("verdict")
        scored_df = texts_df.select("doc_id", prediction)
        is_toxic = (F.col("verdict.score") >= threshold).alias("toxic")
        return scored_df.select(
            "doc_id", "verdict.score", is_toxic, "verdict.sentences"
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, without a join or a write."""
        return ensure_parallelism(docs).filter(
            self._verdict(docs.sparkSession, threshold)["score"] < threshold
        )

    def _verdict(self, spark: SparkSession, threshold: float) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        predict_udf = make_text_udf(
            spark,
            lambda texts: broadcast_model.value._judge(texts, threshold),
            PREDICTION_SCHEMA,
        )
        return predict_udf("text")

    def _judge(self, texts: list[bytes], threshold: float) -> dict:
        sentences = _Sentences(texts)
        sentence_ids, feature_ids = sentences.cues_among(self.cues)
        hazards = _compute_hazards(
            np.bincount(sentence_ids, self.weights[feature_ids], sentences.bounds[-1])
        )
        probs = -np.expm1(-hazards)
        flagged_ids = np.flatnonzero((probs >= threshold) & (probs > 0))
        text_indices, starts, ends = sentences.spans(flagged_ids)
        snippets = [
            texts[i][start:end].decode(errors="replace")
            for i, start, end in zip(text_indices, starts, ends)
        ]
        flagged_sentences = to_struct_array(
            start=starts,
            end=ends,
            score=probs[flagged_ids],
            text=pa.array(snippets, "string"),
        )
        return {
            "score": -np.expm1(-self.leak - sum_segments(hazards, sentences.bounds)),
            "sentences": to_list_array(
                flagged_sentences, np.searchsorted(flagged_ids, sentences.bounds)
            ),
        }


class _Sentences:
    """The non-empty sentences in a block of texts, numbered consecutively across the block."""

    def __init__(self, texts: list[bytes]):
        self.words = words = split_words(texts, NOT_ALPHANUMERIC)
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        delimiter_positions = np.flatnonzero(is_any_of(words.data, SENTENCE_DELIMITERS))
        is_sentence_start[np.searchsorted(words.starts, delimiter_positions)] = True
        self._word_bounds = np.flatnonzero(is_sentence_start)
        self.bounds = np.searchsorted(self._word_bounds, words.bounds)
        self._firsts, self.word_codes = distinct(words.keys)

    def word_cues(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word codes and their feature hashes, for whole words and then each stem length."""
        starts = self.words.starts[self._firsts]
        sizes = self.words.sizes[self._firsts]
        yield np.arange(len(starts)), self.words.keys[self._firsts]
        for stem_length in STEM_LENGTHS:
            codes = np.flatnonzero(sizes > stem_length)
            yield codes, mix64(
                read_leading_bytes(self.words.data, starts[codes], stem_length)
            )

    def occurrences(
        self, codes: np.ndarray, values: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Return the distinct (group id, value) pairs of the words whose code maps to a value."""
        value_by_code = np.full(len(self._firsts), -1)
        value_by_code[codes] = values
        values = value_by_code[self.word_codes]
        word_indices = np.flatnonzero(values >= 0)
        pairs = np.sort(group_ids[word_indices] << 32 | values[word_indices])
        pairs = pairs[is_run_start(pairs)]
        return np.array([pairs >> 32, pairs & 0xFFFFFFFF])

    def cues_among(self, features: np.ndarray) -> np.ndarray:
        """Return (sentence id, feature index) pairs matching ``features``, sorted by sentence."""
        sentence_ids = offsets_to_segment_ids(self._word_bounds)
        matches = [
            self.occurrences(codes, find_sorted(features, hashes), sentence_ids)
            for codes, hashes in self.word_cues()
        ]
        pairs = np.concatenate(matches, axis=1)
        return pairs[:, argsort_groups(pairs[0])]

    def spans(
        self, sentence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sentence's text index and its byte range in that text, first word to last."""
        words = self.words
        text_indices = np.searchsorted(self.bounds, sentence_ids, "right") - 1
        first = self._word_bounds[sentence_ids]
        last = self._word_bounds[sentence_ids + 1] - 1
        text_starts = words.text_starts[text_indices]
        return (
            text_indices,
            words.starts[first] - text_starts,
            words.starts[last] + words.sizes[last] - text_starts,
        )


def _select_features(sample_df: DataFrame) -> np.ndarray:
    """Return the sorted hashes of features that significantly more than double the toxicity odds.

    The likelihood ratio of the labels of the documents containing a feature must exceed the number
    of documents in the sample.
    """

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, 6 * MEGABYTE):
            sentences = _Sentences(block["text"].to_pylist())
            labels = block["label"].to_numpy()
            text_indices = sentences.words.texts
            for codes, hashes in sentences.word_cues():
                first_indices, feature_codes = distinct(hashes)
                doc_indices, feature_ids = sentences.occurrences(
                    codes, feature_codes, text_indices
                )
                toxic_counts = np.bincount(feature_ids, labels[doc_indices]).astype(
                    np.int64
                )
                yield pa.record_batch(
                    {
                        "cue": hashes[first_indices].view(np.int64),
                        "n": np.bincount(feature_ids),
                        "toxic": toxic_counts,
                    }
                )

    ship_library(sample_df.sparkSession)
    num_docs, num_toxic_docs = sample_df.agg(
        F.count("*") + 2, total("label") + 1
    ).first()
    doubled_odds_rate = 2 * num_toxic_docs / (num_docs + num_toxic_docs)
    doc_count = F.col("n")
    toxic_count = F.col("toxic")
    log_ratio = sum(
        F.when(count > 0, count * F.log(count / (doc_count * rate))).otherwise(0)
        for count, rate in (
            (toxic_count, doubled_odds_rate),
            (doc_count - toxic_count, 1 - doubled_odds_rate),
        )
    )
    selected_df = (
        sample_df.select(to_utf8_bytes("text").alias("text"), "label")
        .mapInArrow(count_features, "cue long, n long, toxic long")
        .groupBy("cue")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_count > doc_count * doubled_odds_rate)
            & (log_ratio > math.log(num_docs))
        )
    )
    return np.sort(
        selected_df.select("cue").toArrow()["cue"].to_numpy().view(np.uint64)
    )


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Return each sentence's hazard, ``-log(P(clean))``. Hazards are additive under noisy-or."""
    return np.logaddexp(0, BIAS + weight_sums) - np.logaddexp(0, BIAS)


def _train(bags: pa.Table, num_features: int) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak term with resilient backpropagation (Rprop)."""
    labels = bags["label"].to_numpy()
    feature_lists, is_sentence_start = (
        bags[name].combine_chunks() for name in ("bag.cues", "bag.opens")
    )
    feature_ids = feature_lists.flatten().to_numpy()
    is_sentence_start = is_sentence_start.flatten().to_numpy(zero_copy_only=False)
    sentence_ids = np.cumsum(is_sentence_start) - 1
    bag_ids = offsets_to_segment_ids(
        sizes_to_offsets(feature_lists.value_lengths().to_numpy())
    )[is_sentence_start]

    def compute_gradient(weights: np.ndarray, leak: float) -> np.ndarray:
        weight_sums = np.bincount(sentence_ids, weights[feature_ids])
        hazards = leak + np.bincount(
            bag_ids, _compute_hazards(weight_sums), len(labels)
        )
        grad_hazards = 1 + labels / np.expm1(-hazards)
        grad_sums = grad_hazards[bag_ids] / (1 + np.exp(-BIAS - weight_sums))
        grad_weights = (
            np.bincount(feature_ids, grad_sums[sentence_ids], num_features)
            + LASSO
            + RIDGE * weights
        )
        return np.append(grad_weights, -leak * grad_hazards.sum())

    # The last parameter is -log(leak).
    params = np.append(np.zeros(num_features), 4.0)
    step_sizes = np.full(len(params), 0.1)
    prev_signs = np.zeros(len(params))
    for _ in range(TRAINING_STEPS):
        signs = np.sign(compute_gradient(params[:-1], np.exp(-params[-1])))
        step_factors = np.select(
            [signs * prev_signs > 0, signs * prev_signs < 0], [1.2, 0.5], 1
        )
        step_sizes = np.minimum(step_sizes * step_factors, 0.5)
        prev_signs = np.where(signs * prev_signs < 0, 0, signs)
        params = np.clip(params - prev_signs * step_sizes, 0, 20)
    return params[:-1], float(np.exp(-params[-1]))
