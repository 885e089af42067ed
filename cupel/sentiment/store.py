"""A persistent label cache, so an expensive or non-deterministic scorer runs once per text."""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.text import has_text
from cupel.operators.joins import can_broadcast, join_on, lookup
from cupel.sentiment.scorer import Scorer, with_sentiment
from cupel.sources.scratch import Workspace
from cupel.sources.table import Table
from cupel.transactions import REVIEW_COL, SENTIMENT_COL

logger = logging.getLogger(__name__)

LABELLED_IN_RUN_COL = "labelled_in_run"


class LabellingRun(NamedTuple):
    """A run's ``number`` and its counts of submitted (``asked``) and unlabelled (``unanswered``) texts."""

    number: int
    asked: int
    unanswered: int


def label_new_texts(store: Table, df: DataFrame, scorer: Scorer) -> LabellingRun:
    """Score the distinct reviews in ``df`` that are not yet in ``store``, and append their labels.

    Labels are committed per chunk, so a failure loses at most one chunk. A text that gets no
    usable label is not stored and is retried on the next run.
    """
    spark = df.sparkSession
    run_number = store.note.get("runs", 0) + 1
    texts_df = df.select(REVIEW_COL).filter(has_text(F.col(REVIEW_COL))).distinct()
    if store.exists():
        # Spark would push a plain anti join below the distinct, where common phrases cause key skew.
        stored_df = _get_stored_labels(df, store).select(
            REVIEW_COL, LABELLED_IN_RUN_COL
        )
        texts_df = (
            texts_df.join(stored_df, REVIEW_COL, "left")
            .filter(F.isnull(LABELLED_IN_RUN_COL))
            .select(REVIEW_COL)
        )
    with Workspace(spark, "labelling") as workspace:
        pending_df = workspace.store(
            texts_df, maxRecordsPerFile=str(scorer.chunk_texts)
        )
        file_names = sorted(path.rpartition("/")[2] for path in pending_df.inputFiles())
        submitted_count, labelled_count = pending_df.count(), 0
        num_chunks = max(math.ceil(submitted_count / scorer.chunk_texts), 1)
        for chunk_index in range(num_chunks):
            chunk_df = pending_df.filter(
                F.col("_metadata.file_name").isin(file_names[chunk_index::num_chunks])
            )
            num_partitions = scorer.concurrency or spark.sparkContext.defaultParallelism
            # Materialize before filtering, as Spark may re-evaluate the scorer for a filter on its output.
            labels_df = workspace.store(
                with_sentiment(chunk_df.repartition(num_partitions), scorer)
            ).dropna()
            store.append(
                labels_df.withColumn(LABELLED_IN_RUN_COL, F.lit(run_number)),
                {"runs": run_number},
            )
            labelled_count += labels_df.count()
    if labelled_count < submitted_count:
        logger.warning(
            "%s gave no usable label for %d of %d texts",
            scorer.name,
            submitted_count - labelled_count,
            submitted_count,
        )
    return LabellingRun(run_number, submitted_count, submitted_count - labelled_count)


def with_stored_labels(
    df: DataFrame, store: Table, as_of_run: int | None = None
) -> DataFrame:
    """Add or replace the label column with each review's stored label, as of run ``as_of_run``."""

    def filter_by_run(labels_df: DataFrame) -> DataFrame:
        return labels_df.filter(F.col(LABELLED_IN_RUN_COL) <= as_of_run).select(
            REVIEW_COL, SENTIMENT_COL
        )

    as_of_run, unlabelled_df = as_of_run or store.note["runs"], df.drop(SENTIMENT_COL)
    if can_broadcast(labels_df := filter_by_run(store.read())):
        return join_on(unlabelled_df, F.broadcast(labels_df), [REVIEW_COL], "left")
    return lookup(
        unlabelled_df,
        filter_by_run(_get_stored_labels(df, store)),
        [REVIEW_COL],
        "left",
    )


def _get_stored_labels(df: DataFrame, store: Table) -> DataFrame:
    """Return a superset of the stored labels for ``df``. A small batch avoids shuffling the whole store."""
    review_hashes_df = df.select(F.xxhash64(REVIEW_COL).alias("_wanted"))
    if not can_broadcast(review_hashes_df):
        return store.read()
    return store.read().join(
        F.broadcast(review_hashes_df),
        F.xxhash64(REVIEW_COL) == F.col("_wanted"),
        "semi",
    )
