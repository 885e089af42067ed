"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
from unittest.mock import patch

import numpy as np
import pytest

from cupel.llm.minhash import MultiIndex, compute_shingle_sets
from cupel.llm.near_duplicates import (
    _HammingJoin,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_words
from tests.support.rows import bag, collect_by_key


def make_numbered_text(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def generate_near_duplicate_clusters(max_edits):
    """Generate clusters of edited copies near the threshold; one holds a third of all texts."""
    rng, texts = random.Random(0), []
    for cluster_size in (150, 30, *[4] * 40, *[1] * 60):
        original = generate_words(rng, 100)
        for _ in range(cluster_size):
            words = list(original)
            for position in rng.sample(range(100), rng.randint(1, max_edits)):
                words[position] = f"edit{rng.random()}"
            texts.append(" ".join(words))
    chain = [make_numbered_text(start, start + 100) for start in range(1_000, 1_200, 8)]
    texts += chain + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return texts


def count_tile_rows(spark, texts, shingle_words):
    """Assert that grouping is correct and return the number of shingle sets sent to join tiles."""
    original_connect = _HammingJoin.connect
    counts = []

    def connect_spy(join, workspace, tiles_df, *args):
        counts.append(tiles_df.count())
        return original_connect(join, workspace, tiles_df, *args)

    with patch.object(_HammingJoin, "connect", connect_spy):
        groups_df = group_near_duplicates(
            documents(spark, texts), shingle_words, slice_weight=6_000
        )
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)), shingle_words)
    assert collect_by_key(groups_df, "doc_id", "n_shingles", "component_id") == expected
    return sum(counts)


@pytest.mark.parametrize(
    ("shingle_words", "percent", "edits", "slice_weight"),
    [(2, 80, 8, 3_000), (5, 70, 5, 10**6)],
)
def test_groups_match_brute_force(
    spark, as_if_huge, shingle_words, percent, edits, slice_weight
):
    texts = generate_near_duplicate_clusters(edits)
    groups_df = group_near_duplicates(
        documents(spark, texts), shingle_words, percent / 100, slice_weight
    )
    expected = brute_force.find_near_duplicates(
        dict(enumerate(texts)), shingle_words, percent
    )
    assert collect_by_key(groups_df, "doc_id", "n_shingles", "component_id") == expected
    assert groups_df.filter("kept != (doc_id = component_id)").isEmpty()


def test_tile_replication_is_bounded_for_large_cluster_with_distant_copies(spark):
    rng, texts = random.Random(0), []
    for _ in range(800):
        words = make_numbered_text(0, 150).split()
        for position in rng.sample(range(150), rng.randint(0, 6)):
            words[position] = f"edit{rng.randrange(50)}"
        texts.append(" ".join(words))
    assert count_tile_rows(spark, texts, shingle_words=5) <= 4 * len(texts)


def test_tile_replication_is_bounded_when_all_texts_share_a_passage(spark):
    starts = [*range(1_000, 61_000, 100), *range(1_005, 4_005, 100)]
    texts = [
        f"{make_numbered_text(0, 100)} {make_numbered_text(start, start + 30)}"
        for start in starts
    ]
    assert count_tile_rows(spark, texts, shingle_words=2) <= 4 * len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        make_numbered_text(0, 100),
        make_numbered_text(0, 80),
        make_numbered_text(200, 300),
        make_numbered_text(200, 279),
    ]
    groups_df = group_near_duplicates(documents(spark, texts), shingle_words=1)
    assert collect_by_key(groups_df, "doc_id", "component_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "other"),
        (None, "A  B"),
        (6, "a b"),
        (None, "alone"),
        (7, ""),
        (8, None),
    ]
    ids, texts = map(list, zip(*rows))
    docs_df = documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        [rows[0], rows[2], *rows[5:]], 1
    )


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(5, 8, 2), MultiIndex(7, 3, 0)]
)
def test_signatures_within_max_distance_always_share_a_key(index):
    rng = np.random.default_rng(0)
    signatures = rng.integers(0, 256, (300, index.symbols), np.uint8)
    # In the worst case, mismatches are spread evenly across the chunks.
    permutations = rng.random((300, index.chunks, index.chunk_symbols)).argsort(axis=2)
    flip_mask = (permutations <= index.chunk_errors).reshape(300, -1)
    assert not (index.keys(signatures) == index.keys(signatures ^ flip_mask)).any()
    flip_mask[
        np.arange(300), (flip_mask * rng.random(flip_mask.shape)).argmax(axis=1)
    ] = False
    assert set(flip_mask.sum(axis=1)) == {index.max_distance}
    assert (
        (index.keys(signatures) == index.keys(signatures ^ flip_mask)).any(axis=1).all()
    )


def test_signature_distances_are_binomial():
    index = MultiIndex()
    starts = range(0, 200_000, 100)
    left, right = (
        index.signatures(
            compute_shingle_sets(
                [make_numbered_text(start, start + size).encode() for start in starts],
                1,
            )
        )
        for size in (100, 80)
    )
    distances = (left != right).sum(axis=1)
    p_mismatch = 0.2 * 255 / 256
    assert distances.mean() == pytest.approx(index.symbols * p_mismatch, rel=0.02)
    assert distances.var() == pytest.approx(
        index.symbols * p_mismatch * (1 - p_mismatch), rel=0.1
    )
    assert MultiIndex.for_similarity(0.8) == index
