"""The interface between validation and the sentiment scorers that label reviews."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.functions.text import has_text
from cupel.transactions import REVIEW_COL, SENTIMENT_COL

LABELS = ("positive", "negative", "neutral", "mixed")


@dataclass(frozen=True)
class Scorer:
    """A text labelling function and its execution settings.

    ``apply(df, text, label)`` returns ``df`` with a new column named ``label``; ``text`` is null
    where there is nothing to label. A ``repeatable`` scorer is cheap and deterministic. Any other
    scorer runs once per distinct text, and its labels are cached under ``name``. In that case it
    runs in ``concurrency`` parallel tasks (one per core by default), and labels are persisted in
    chunks of about ``chunk_texts`` texts.
    """

    name: str
    apply: Callable[[DataFrame, Column, str], DataFrame]
    repeatable: bool
    concurrency: int | None = None
    chunk_texts: int = 1_000_000


def expression_scorer(
    name: str,
    label_fn: Callable[[Column], Column],
    repeatable: bool = False,
    **scorer_options: int | None,
) -> Scorer:
    """Build a scorer from a column expression, such as a call to a hosted model's SQL function."""

    def apply(df: DataFrame, text: Column, label: str) -> DataFrame:
        return df.withColumn(label, label_fn(text))

    return Scorer(name, apply, repeatable, **scorer_options)


def with_sentiment(
    df: DataFrame,
    scorer: Scorer | None,
    text_col: str = REVIEW_COL,
    label: str = SENTIMENT_COL,
) -> DataFrame:
    """Add or replace the ``label`` column.

    The label is null for null, empty or space-only text, and for every row if ``scorer`` is None.
    A DataFrame without ``text_col`` is returned unchanged.
    """
    if text_col not in df.columns:
        return df
    if scorer is None:
        return df.withColumn(label, F.lit(None).cast("string"))
    has_review = has_text(column(text_col))
    scored_df = scorer.apply(df, F.when(has_review, column(text_col)), "_scored")
    return scored_df.withColumn(label, F.when(has_review, F.col("_scored"))).drop(
        "_scored"
    )
