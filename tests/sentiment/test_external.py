"""Tests for user-supplied models and the label store that caches their predictions.

All models and predictions are test stubs.
"""

import os

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from cupel.sentiment.external import batch_model_scorer, sql_function_scorer
from cupel.sentiment.scorer import expression_scorer, with_sentiment
from cupel.sentiment.store import (
    LABELLED_IN_RUN_COL,
    label_new_texts,
    with_stored_labels,
)
from cupel.settings import MAX_BROADCAST_BYTES
from cupel.transactions import REVIEW_COL, SENTIMENT_COL
from tests.support.plans import get_query_plan
from tests.support.rows import bag, create_df, collect_by_key


def create_reviews_df(spark, *texts):
    return create_df(
        spark, [(text,) for text in texts], f"{REVIEW_COL} string"
    ).coalesce(1)


def labels(spark, scorer, *texts):
    return collect_by_key(
        with_sentiment(create_reviews_df(spark, *texts), scorer),
        REVIEW_COL,
        SENTIMENT_COL,
    )


def test_predictions_are_normalized_and_aligned_with_inputs(spark):
    def echo_model(texts):
        if len(texts) > 2 or not all(text.strip() for text in texts):
            raise ValueError(texts)
        return texts

    expected = {
        " Positive\n": "positive",
        None: None,
        "mixed": "mixed",
        " ": None,
        "unsure": None,
    }
    scorer = batch_model_scorer("echo", lambda: echo_model, batch_size=2)
    assert labels(spark, scorer, *expected) == expected


def test_failed_request_is_retried_up_to_attempt_limit(spark):
    def load_model():
        pending_errors = [TimeoutError("no answer")] * 2

        def model(texts):
            if pending_errors:
                raise pending_errors.pop()
            return ["neutral"] * len(texts)

        return model

    retrying_scorer = batch_model_scorer(
        "flaky", load_model, attempts=3, pause_seconds=0
    )
    assert labels(spark, retrying_scorer, "text") == {"text": "neutral"}
    with pytest.raises(PythonException, match="no answer"):
        labels(
            spark,
            batch_model_scorer("flaky", load_model, attempts=2, pause_seconds=0),
            "text",
        )


def test_too_few_predictions_fail_the_job(spark):
    scorer = batch_model_scorer("terse", lambda: lambda _: ["neutral"])
    with pytest.raises(PythonException, match="1 answers for 2 texts"):
        labels(spark, scorer, "one", "two")


def test_sql_function_can_be_used_as_scorer(spark):
    assert labels(spark, sql_function_scorer("lower"), "MIXED", "") == {
        "MIXED": "mixed",
        "": None,
    }


def test_each_distinct_text_is_scored_once_across_runs(spark, lake):
    scored_count = spark.sparkContext.accumulator(0)

    def count_texts(texts):
        scored_count.add(len(texts))
        return ["neutral"] * len(texts)

    scorer = batch_model_scorer("counting/1", lambda: count_texts)
    store = lake.labels(scorer.name)
    for texts in (["a", "a", " ", None], ["a", "A", "A"], ["A"]):
        label_new_texts(store, create_reviews_df(spark, *texts), scorer)
    assert collect_by_key(store.read(), REVIEW_COL, LABELLED_IN_RUN_COL) == {
        "a": 1,
        "A": 2,
    }
    assert scored_count.value == 2


def test_small_batch_lookup_does_not_shuffle_large_store(spark, lake, configure):
    configure(
        {MAX_BROADCAST_BYTES.key: 1_000, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    store = lake.labels("lower")
    texts = [f"TEXT {i}" for i in range(100)]
    label_new_texts(
        store, create_reviews_df(spark, *texts), expression_scorer("lower", F.lower)
    )
    labelled_df = with_stored_labels(
        create_reviews_df(spark, "TEXT 7", "TEXT 7", None), store
    )
    assert "hashpartitioning" not in get_query_plan(labelled_df)
    assert bag(labelled_df) == {("TEXT 7", "text 7"): 2, (None, None): 1}


def test_stored_labels_join_to_every_row_of_skewed_key(spark, lake, as_if_huge):
    reviews_df = create_reviews_df(
        spark, *["Positive"] * 50, *[None] * 20, "Mixed"
    ).repartition(4)
    store = lake.labels("lower")
    label_new_texts(store, reviews_df, expression_scorer("lower", F.lower))
    assert bag(with_stored_labels(reviews_df, store)) == {
        ("Positive", "positive"): 50,
        (None, None): 20,
        ("Mixed", "mixed"): 1,
    }


def test_invalid_prediction_is_retried_in_next_run(spark, lake):
    store = lake.labels("model")
    reviews_df = create_reviews_df(spark, "Awful", "positive")
    first_run = label_new_texts(
        store, reviews_df, batch_model_scorer("model", lambda: list)
    )
    fixed_scorer = batch_model_scorer(
        "model", lambda: lambda texts: ["negative"] * len(texts)
    )
    second_run = label_new_texts(store, reviews_df, fixed_scorer)
    assert (first_run, second_run) == ((1, 2, 1), (2, 1, 0))
    for run_number, label in {
        first_run.number: None,
        second_run.number: "negative",
    }.items():
        labelled_df = with_stored_labels(reviews_df, store, run_number)
        assert collect_by_key(labelled_df, REVIEW_COL, SENTIMENT_COL) == {
            "Awful": label,
            "positive": "positive",
        }


def test_completed_chunks_persist_after_failure(spark, lake):
    store = lake.labels("model")
    reviews_df = create_reviews_df(spark, *"abcdef")
    store_path = store.path

    def fail_after_one_chunk(texts):
        if os.path.exists(store_path):
            raise RuntimeError("quota used up")
        return ["neutral"] * len(texts)

    with pytest.raises(PythonException, match="quota"):
        label_new_texts(
            store,
            reviews_df,
            batch_model_scorer("model", lambda: fail_after_one_chunk, chunk_texts=2),
        )
    assert store.read().count() == 2
    assert (
        label_new_texts(store, reviews_df, expression_scorer("model", F.lower)).asked
        == 4
    )


def test_concurrency_sets_number_of_scoring_partitions(spark, lake):
    scorer = expression_scorer(
        "task", lambda _: F.spark_partition_id().cast("string"), concurrency=3
    )
    label_new_texts(lake.labels("task"), create_reviews_df(spark, *"abcdefghi"), scorer)
    assert len(bag(lake.labels("task").read(), SENTIMENT_COL)) == 3
