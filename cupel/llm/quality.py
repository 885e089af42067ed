"""Document quality scoring by hierarchical empirical Bayes, from a text score and a site prior.

A classifier predicts the probability that each text is good. Grouped sums of those probabilities
give each host a Beta posterior around the corpus mean, and each path one around its host's mean.
Shrinkage towards the parent level is estimated from the variance between groups, so sparse sites
stay near the global prior, and sites have no effect if they don't differ. A document's prior is the
leave-one-out posterior of its path, and its text supplies the likelihood ratio.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import column, total
from cupel.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    sample_labelled_documents,
    ensure_parallelism,
    exclude_documents,
)
from cupel.llm.tasks import make_text_udf
from cupel.llm.text_statistics import TEXT_METRICS, compute_text_metrics
from cupel.operators.joins import lookup
from cupel.sources.files import HadoopFileSystem
from cupel.sources.scratch import Workspace, materialize

# The classifier is piecewise linear in each metric, with breakpoints at these values.
KNOTS = np.array([0, 0.01, 0.03, 0.06, 0.1, 0.2, 0.35, 0.5, 0.7, 1])
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 25

# Prior strength is a pseudo-count of documents. Priors are clipped so they never decide alone.
MIN_STRENGTH, MAX_STRENGTH = 2.0, 1e12
MIN_PRIOR = 1e-3

QUALITY_THRESHOLD = 0.5

Levels = Sequence[Column | str]


def extract_url_levels(url: Column | str) -> list[Column]:
    """Return a URL's host without a leading ``www.``, and the first directory of its path."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return [
        F.regexp_replace(F.lower(host), r"^www\.", ""),
        F.regexp_extract(path, "^/([^/]*)/", 1),
    ]


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on text metrics, with the positive rate of its training data."""

    weights: np.ndarray
    good_share: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label: str = "quality",
        max_rows: int = 30_000,
    ) -> QualityModel:
        """Train on the full texts of a sample of at most ``max_rows`` labelled documents.

        With no labels, every document scores 0.5 and is accepted.
        """

        def extract_metrics(texts: list[bytes]) -> dict:
            return {"values": list(compute_text_metrics(texts))}

        metrics_col = make_text_udf(
            docs.sparkSession, extract_metrics, "values array<double>"
        )("text").values
        train_df = sample_labelled_documents(
            ensure_parallelism(docs), labels, label, max_rows
        )
        sample = train_df.select("label", metrics_col.alias("values")).toArrow()
        metrics = (
            sample["values"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(TEXT_METRICS))
        )
        targets = sample["label"].to_numpy()
        positive_rate = (targets.sum() + 1) / (len(targets) + 2)
        return cls(
            _fit_logistic_regression(_build_spline_features(metrics), targets),
            positive_rate,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        params = HadoopFileSystem(spark, path).read_json(path)
        return cls(np.array(params["weights"]), params["good_share"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new JSON file. Priors are computed from the scored corpus."""
        params = {"weights": self.weights.tolist(), "good_share": self.good_share}
        HadoopFileSystem(spark, path).create_json(path, params)

    def score(
        self, docs: DataFrame, levels: Levels = (), threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return each row's document key, ``text_score``, ``prior``, ``score`` and ``accepted``.

        ``levels`` are nested from coarsest to finest, as in ``extract_url_levels``. A null level is
        unknown, so the document takes its prior from the parent levels. Duplicate rows each count
        towards the priors, and a null text is scored as an empty one.
        """
        weights = self.weights
        level_names = [f"level_{depth}" for depth in range(len(levels))]

        def predict_margins(texts: list[bytes]) -> dict:
            return {
                "margin": (
                    _build_spline_features(compute_text_metrics(texts)) * weights
                ).sum(axis=1)
            }

        margin = make_text_udf(docs.sparkSession, predict_margins, "margin double")(
            "text"
        )["margin"]
        level_cols = [
            column(level) if isinstance(level, str) else level for level in levels
        ]
        aliased_cols = [col.alias(name) for col, name in zip(level_cols, level_names)]
        margins_df = ensure_parallelism(docs).select(
            *doc_key_exprs(), *aliased_cols, margin.alias("margin")
        )
        with Workspace(docs.sparkSession, "quality") as workspace:
            text_scores_df = workspace.store(margins_df).withColumn(
                "text_score", _sigmoid(F.col("margin"))
            )
            prior = F.least(F.greatest("prior", F.lit(MIN_PRIOR)), F.lit(1 - MIN_PRIOR))
            log_ratio = F.col("margin") - math.log(
                self.good_share / (1 - self.good_share)
            )
            score = _sigmoid(F.log(prior / (1 - prior)) + log_ratio)
            scored_df = _with_priors(workspace, text_scores_df, level_names).select(
                *DOC_KEY_COLUMNS,
                "text_score",
                "prior",
                score.alias("score"),
                (score >= threshold).alias("accepted"),
            )
            return materialize(scored_df, "quality")

    def drop_rejected(
        self, docs: DataFrame, levels: Levels = (), threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Drop the documents that ``score`` rejects, and all rows with the same id and text."""
        return exclude_documents(
            docs, self.score(docs, levels, threshold).filter(~F.col("accepted"))
        )


def _with_priors(
    workspace: Workspace, text_scores_df: DataFrame, level_names: list[str]
) -> DataFrame:
    """Add each document's leave-one-out ``prior``, refined level by level from the text scores."""
    text_score = F.col("text_score")
    n = F.col("n")
    group_sum = F.col("votes")
    count, global_sum = text_scores_df.agg(F.count("*"), total(text_score)).first()
    priors_df = text_scores_df.withColumn(
        "prior", (global_sum - text_score + 1) / (count + 1)
    )
    parents_df = None
    for depth in range(1, len(level_names) + 1):
        keys = level_names[:depth]
        non_null_df = text_scores_df.dropna(subset=keys)
        groups_df = non_null_df.groupBy(keys).agg(
            F.count("*").alias("n"), F.sum(text_score).alias("votes")
        )
        if parents_df is None:
            groups_df = workspace.store(
                groups_df.withColumn("above", F.lit((global_sum + 1) / (count + 2)))
            )
        else:
            groups_df = workspace.store(lookup(groups_df, parents_df, keys[:-1]))
        strength = _estimate_prior_strength(groups_df)
        posterior = (strength * F.col("above") + group_sum) / (strength + n)
        parents_df = groups_df.select(*keys, posterior.alias("above"))
        refined_prior = (strength * F.col("prior") + group_sum - text_score) / (
            strength + n - 1
        )
        joined_df = lookup(priors_df, groups_df.drop("above"), keys, "left")
        priors_df = joined_df.withColumn(
            "prior", F.coalesce(refined_prior, "prior")
        ).drop("n", "votes")
    return priors_df


def _estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate the parent level's pseudo-count by the beta-binomial method of moments.

    With intraclass correlation r, a group's score sum has 1 + (n - 1) r times binomial variance.
    """
    n, parent_mean = F.col("n"), F.col("above")
    dispersion = (F.col("votes") - n * parent_mean) ** 2 / (
        n * parent_mean * (1 - parent_mean)
    )
    (correlation,) = (
        groups_df.filter(n > 1).agg(F.sum(dispersion - 1) / F.sum(n - 1)).first()
    )
    return max(1 / max(correlation or 0, 1 / MAX_STRENGTH) - 1, MIN_STRENGTH)


def _sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _build_spline_features(metrics: np.ndarray) -> np.ndarray:
    """Return an intercept and one clipped linear ramp per metric and ``KNOTS`` interval."""
    ramps = np.clip((metrics[:, :, None] - KNOTS[:-1]) / np.diff(KNOTS), 0, 1)
    features = ramps.reshape(-1, len(TEXT_METRICS) * (len(KNOTS) - 1))
    return np.column_stack([np.ones(len(metrics)), features])


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression by Newton's method, limiting each weight update to 1."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - targets) + RIDGE_PENALTY * weights
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-8:
            break
    return weights
