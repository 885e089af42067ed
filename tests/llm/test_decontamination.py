"""Test winnowing-based decontamination against a brute-force search of every window."""

import random

import pytest

from cupel.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.rows import bag, create_df, collect_by_key


def make_benchmark_df(spark, items):
    return create_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize("window", [13, 4])
def test_finds_every_shared_window(spark, as_if_huge, window):
    rng = random.Random(0)
    passages = [generate_words(rng, size) for size in (*range(2, 16), 30, 40, 60)]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        (100, items[-1][1]),
        items[-1],
        (None, "a"),
        (101, None),
        (102, "?!"),
        (103, "word " * 20),
        (104, "ÉCOLE"),
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(300):
        excerpts = (
            words[rng.randint(0, 2) : rng.randint(10, 60)]
            for words in rng.choices(passages, k=2)
        )
        texts.append(
            ", ".join(
                word.upper()
                for excerpt in excerpts
                for word in excerpt + generate_words(rng, rng.choice([0, 200]))
            )
        )
    # A passage split across two documents must not match in either.
    texts += [" ".join(passages[11][:7]), " ".join(passages[11][7:])]

    result_df = find_contamination(
        documents(spark, texts), make_benchmark_df(spark, items), window
    )
    actual = collect_by_key(
        result_df, "doc_id", "n_words", "spans", "n_hit", "item_ids", "contaminated"
    )
    for doc_id, text in enumerate(texts):
        n_words, hit_positions, item_ids = brute_force.contamination(
            text, items, window
        )
        spans = list(
            zip(
                sorted(pos for pos in hit_positions if pos - 1 not in hit_positions),
                sorted(
                    pos + 1 for pos in hit_positions if pos + 1 not in hit_positions
                ),
            )
        )
        assert actual[doc_id] == (
            n_words,
            spans,
            len(hit_positions),
            item_ids,
            20 * len(hit_positions) >= max(n_words, 1),
        )


def test_drops_rows_at_five_percent_overlap_and_preserves_others(spark):
    texts = [
        "secret" + " x" * 19,
        "secret" + " x" * 20,
        "secret" + " x" * 20,
        "secret",
        None,
    ]
    docs_df = documents(spark, texts, [1, 1, 1, None, None])
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(0, "Secret.")]))
    assert clean_df.columns == docs_df.columns
    assert bag(clean_df, "doc_id", "text") == {(1, texts[1]): 2, (None, None): 1}


def test_empty_inputs_produce_no_matches(spark):
    assert find_contamination(
        documents(spark, []), make_benchmark_df(spark, [(0, "a")])
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, ["a"]), make_benchmark_df(spark, [])
    )
    assert collect_by_key(result_df, "doc_id", "spans", "item_ids", "contaminated") == {
        0: ([], [], False)
    }
