"""Test the toxicity and quality models on held-out documents. Insults and spam are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from cupel.llm.documents import sample_labelled_documents
from cupel.llm.quality import QualityModel, extract_url_levels
from cupel.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    generate_sentences,
)
from tests.support.plans import get_query_plan
from tests.support.rows import bag, create_df, collect_by_key, values

INSULTS = ["snarfle", "grobnik", "zuggish"]


def labels(spark, label_col, label_values):
    return create_df(
        spark, list(enumerate(map(int, label_values))), f"doc_id long, {label_col} int"
    )


def save_and_reload(spark, model, model_dir):
    model.save(spark, f"{model_dir}/model.json")
    return type(model).load(spark, f"{model_dir}/model.json")


def generate_forum_posts(seed, count):
    """Return (text, insult) pairs, where insult is the text's only toxic sentence or None."""
    rng, posts = random.Random(seed), []
    for i in range(count):
        sentences = generate_sentences(rng, rng.randint(1, 12))
        insult = None
        if i % 5 == 0:
            insult = " ".join(
                [*generate_words(rng, 3), rng.choice(INSULTS), *generate_words(rng, 2)]
            )
            sentences.insert(rng.randint(0, len(sentences)), f"Été.\n{insult}!")
        posts.append((" ".join([*sentences, "Été."]), insult))
    return posts


def generate_crawl_texts(seed, count):
    """Return (text, is_good) pairs, where is_good is True for prose and False for spam."""
    rng = random.Random(seed)
    corruptions = [
        " | ".join,
        "### ".join,
        lambda words: " ".join(words[:2] * 30),
        lambda words: " ".join(words).upper(),
    ]
    return [
        (
            (" ".join(generate_sentences(rng, rng.randint(2, 20))), True)
            if i % 4
            else (
                rng.choice(corruptions)(generate_words(rng, rng.randint(20, 90))),
                False,
            )
        )
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def toxicity(spark, tmp_path_factory):
    texts, insults = zip(*generate_forum_posts(0, 400))
    model = ToxicityModel.fit(
        documents(spark, texts), labels(spark, "toxic", map(bool, insults))
    )
    return save_and_reload(spark, model, tmp_path_factory.mktemp("toxicity"))


@pytest.fixture(scope="module")
def quality(spark, tmp_path_factory):
    texts, is_good = zip(*generate_crawl_texts(0, 400))
    model = QualityModel.fit(documents(spark, texts), labels(spark, "quality", is_good))
    return save_and_reload(spark, model, tmp_path_factory.mktemp("quality"))


def test_locates_toxic_sentences_from_document_level_labels(spark, toxicity):
    posts = generate_forum_posts(1, 200)
    actual = collect_by_key(
        toxicity.score(documents(spark, [text for text, _ in posts])),
        "doc_id",
        "toxic",
        "sentences",
    )
    for doc_id, (text, insult) in enumerate(posts):
        is_toxic, spans = actual[doc_id]
        assert is_toxic == bool(insult)
        assert [text.encode()[span.start : span.end].decode() for span in spans] == [
            insult
        ] * is_toxic
        assert [span.text for span in spans] == [insult] * is_toxic


def test_toxicity_score_uses_noisy_or_and_matches_word_stems(spark, toxicity):
    texts = ["", "snarfle", "snarfle. snarfle", "GROBNIKS", "ka. " * 50_000 + "zuggish"]
    scores = collect_by_key(toxicity.score(documents(spark, texts)), "doc_id", "score")
    p_clean_empty, p_clean_once, p_clean_twice = (
        1 - scores[doc_id] for doc_id in range(3)
    )
    assert p_clean_twice / p_clean_empty == pytest.approx(
        (p_clean_once / p_clean_empty) ** 2
    )
    assert min(scores[3], scores[4]) > 0.3


def test_edge_case_and_very_long_texts_are_not_toxic(spark, toxicity):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_sentences(random.Random(2), 5_000))]
    docs_df = documents(spark, texts * 2, [None] * len(texts) * 2)
    filtered_df = toxicity.drop_toxic(docs_df)
    assert bag(filtered_df) == bag(docs_df)
    assert "Exchange" not in get_query_plan(filtered_df)


def test_models_trained_without_labels_keep_all_documents(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    empty_df = documents(spark, [])
    toxicity = ToxicityModel.fit(empty_df, labels(spark, "toxic", []))
    quality = QualityModel.fit(empty_df, labels(spark, "quality", []))
    assert (
        bag(toxicity.drop_toxic(docs_df))
        == bag(quality.drop_rejected(docs_df, ["key"]))
        == bag(docs_df)
    )
    assert (
        toxicity.score(empty_df).isEmpty()
        and quality.score(empty_df, ["key"]).isEmpty()
    )


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    docs_df = documents(
        spark,
        ["twice", "twice", "both", "null", "seven", "no id", None],
        [0, 0, 1, 2, 3, None, 4],
    )
    labels_df = create_df(
        spark,
        [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0)],
        "doc_id long, toxic int",
    )
    assert bag(
        sample_labelled_documents(docs_df, labels_df, "toxic", 9), "text", "label"
    ) == {("twice", 1): 1, (None, 0): 1}
    assert sample_labelled_documents(docs_df, labels_df, "toxic", 1).count() == 1


def test_quality_filter_drops_spam_and_keeps_prose(spark, quality):
    texts, is_good = zip(*generate_crawl_texts(1, 200))
    filtered_df = quality.drop_rejected(documents(spark, texts), ["score", "label"])
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, good in enumerate(is_good) if good
    ]


def test_priors_reflect_large_sites_and_shrink_for_sparse_sites(
    spark, quality, as_if_huge
):
    good_texts, bad_texts = (
        [text for text, is_good in generate_crawl_texts(2, 400) if is_good == label]
        for label in (True, False)
    )
    texts_by_url = {
        "https://good.example/a/": good_texts[:80],
        "https://good.example/tags/": bad_texts[:20],
        "https://www.spam.example/a/": bad_texts[20:80],
        "https://sparse.example/a/": bad_texts[80:81],
        "https://new.example/a/": [],
        "not a url": good_texts[80:200],
    }
    rows = [
        (None, text, f"{url}page")
        for url, texts in texts_by_url.items()
        for text in texts
    ]
    rows += [
        (doc_id, good_texts[-1], f"{url}probe")
        for doc_id, url in enumerate(texts_by_url)
    ]
    scored_df = quality.score(
        create_df(spark, rows, "doc_id long, text string, url string"),
        extract_url_levels("url"),
    )
    probes = collect_by_key(scored_df.dropna(), "doc_id", "prior", "score")
    section, tags, spam, sparse, new, unknown = (
        probes[doc_id] for doc_id in range(len(texts_by_url))
    )
    assert spam < sparse < new < section and tags < new
    assert spam[1] < sparse[1] < new[1] < section[1]
    assert new == pytest.approx(unknown)


def test_grouping_by_identical_sites_does_not_change_scores(spark, quality):
    texts = [text for text, _ in generate_crawl_texts(3, 100)] + EDGE_CASE_TEXTS
    docs_df = documents(spark, texts).withColumn(
        "host", F.explode(F.lit(["a", "b", None]))
    )
    flat_scores, grouped_scores = (
        values(quality.score(docs_df, levels), "score") for levels in ([], ["host"])
    )
    assert grouped_scores == pytest.approx(flat_scores, abs=1e-6)
    assert (
        len(flat_scores) == 3 * len(texts)
        and 0 < flat_scores[0]
        and flat_scores[-1] < 1
    )
