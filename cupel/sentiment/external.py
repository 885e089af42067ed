"""Sentiment scorers backed by a caller-supplied model: a hosted service or a local language model."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import functions as F

from cupel.sentiment.scorer import LABELS, Scorer, expression_scorer

Model = Callable[[list[str]], Sequence[str | None]]


def sql_function_scorer(function_name: str, **scorer_options: int | None) -> Scorer:
    """Build a scorer that calls a SQL function in the session, such as a platform's hosted model."""
    return expression_scorer(
        function_name,
        lambda text: F.call_function(function_name, text),
        **scorer_options,
    )


def batch_model_scorer(
    name: str,
    load_model: Callable[[], Model],
    batch_size: int = 64,
    attempts: int = 4,
    pause_seconds: float = 1.0,
    **scorer_options: int | None,
) -> Scorer:
    """Build a scorer that sends full texts to a Python model in batches of ``batch_size``.

    ``load_model`` runs once per task and returns a function that gives one prediction per text.
    Predictions are lowercased and trimmed, and unknown labels become null. A request that raises
    ``OSError``, such as a connection error or timeout, is retried with exponential backoff; after
    ``attempts`` tries the task fails rather than leaving reviews unlabelled. ``scorer_options``
    sets the ``concurrency`` and ``chunk_texts`` of the ``Scorer``.
    """
    known_labels = frozenset(LABELS)

    def predict_with_retry(model: Model, texts: list[str]) -> Sequence[str | None]:
        for attempt in range(attempts - 1):
            try:
                return model(texts)
            except OSError:
                time.sleep(pause_seconds * 2**attempt)
        return model(texts)

    def label_batch(model: Model, texts: list[str]) -> list[str | None]:
        predictions = [
            str(prediction).strip().lower()
            for prediction in predict_with_retry(model, texts)
        ]
        if len(predictions) != len(texts):
            raise ValueError(
                f"model {name} gave {len(predictions)} answers for {len(texts)} texts"
            )
        return [
            prediction if prediction in known_labels else None
            for prediction in predictions
        ]

    @F.pandas_udf("string")
    def label_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            non_null_texts = texts.dropna()
            inputs, labels = non_null_texts.tolist(), []
            for start in range(0, len(inputs), batch_size):
                labels += label_batch(model, inputs[start : start + batch_size])
            yield pd.Series(labels, index=non_null_texts.index, dtype=object).reindex(
                texts.index
            )

    return expression_scorer(name, label_udf.asNondeterministic(), **scorer_options)
