"""Test the Katz backoff model against a brute-force reference implementation."""

import random

import pytest

from cupel.llm.katz import KatzModel
from cupel.llm.ngrams import Discounts
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.faults import inject_transient_failure
from tests.support.rows import bag, collect_by_key

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


def generate_skewed_corpus(seed, count):
    """Generate random texts in which one bigram accounts for a third of all tokens."""
    rng = random.Random(seed)
    word_lists = (generate_words(rng, rng.randint(0, 40), 600) for _ in range(count))
    return [
        " ".join(word + " of the" * (rng.random() < 0.25) for word in words)
        for words in word_lists
    ]


TRAINING_TEXTS = generate_skewed_corpus(0, 300) + EDGE_CASE_TEXTS[:-1]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Fit a multi-shard trigram model and return its path. Each task's first input read fails."""
    path = str(tmp_path_factory.mktemp("katz") / "model")
    KatzModel.fit(
        inject_transient_failure(
            documents(spark, TRAINING_TEXTS).select("doc_id", "text")
        ),
        path,
        shard_records=1_500,
    )
    return path


def assert_scores_match_reference(spark, model, training_texts):
    texts = training_texts[:50] + generate_skewed_corpus(1, 60) + EDGE_CASE_TEXTS
    reference = brute_force.KatzBackoffModel(training_texts, model.order)
    actual = collect_by_key(
        model.score(documents(spark, texts), block_words=1_000),
        "doc_id",
        *SCORE_COLUMNS,
    )
    assert model.train_tokens == reference.words.total()
    for doc_id, text in enumerate(texts):
        assert actual[doc_id] == pytest.approx(reference.scores(text), rel=1e-9), text


def test_loaded_model_with_hot_contexts_matches_reference(spark, folder):
    assert spark.read.parquet(f"{folder}/hot_contexts/order=3").count() > 1
    assert_scores_match_reference(spark, KatzModel.load(spark, folder), TRAINING_TEXTS)


@pytest.mark.parametrize("order", [1, 4])
def test_other_ngram_orders_match_reference(spark, tmp_path, order):
    model = KatzModel.fit(
        documents(spark, TRAINING_TEXTS), str(tmp_path / "model"), order
    )
    assert_scores_match_reference(spark, model, TRAINING_TEXTS)


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = brute_force.KatzBackoffModel(TRAINING_TEXTS[:60], 3)
    for context in [*reference.followers, ("never", "seen")]:
        probabilities = [
            reference.probability(context, word)
            for word in (*reference.words, brute_force.UNKNOWN)
        ]
        assert min(probabilities) > 0 and sum(probabilities) == pytest.approx(
            1, abs=1e-12
        )


def test_good_turing_discounted_mass_equals_singleton_count():
    count_of_counts = [1_000, 300, 140, 80, 50, 35]
    discount_ratios = Discounts.good_turing(count_of_counts).shares
    discounted_mass = sum(
        count * n_ngrams * (1 - discount_ratios[count])
        for count, n_ngrams in enumerate(count_of_counts, start=1)
    )
    assert discounted_mass == pytest.approx(count_of_counts[0])


def test_empty_model_scores_null_ids_and_duplicate_rows(spark, tmp_path):
    model = KatzModel.fit(documents(spark, []), str(tmp_path / "model"), order=2)
    scored_df = model.score(documents(spark, ["a b", "a b", None], [7, 7, None]))
    assert bag(scored_df) == {(7, 3, 0, 0.0, 0.0): 2, (None, 1, 0, 0.0, 0.0): 1}
    assert model.score(documents(spark, [])).isEmpty()
