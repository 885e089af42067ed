"""Test the prefix filter against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from cupel.llm import packed
from cupel.llm.minhash import compute_shingle_sets
from cupel.llm.prefixes import build_prefix_postings, apply_size_filter
from cupel.sources.scratch import Workspace
from tests.support.rows import create_df


@pytest.mark.parametrize("similarity", [Fraction(4, 5), Fraction(2, 3)], ids=str)
def test_similar_sets_in_different_components_share_a_prefix_key(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(packed, "SHARD_RECORDS", 1_000)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(16)]
    texts = [
        " ".join([*rng.sample(words, rng.randint(0, 14)), f"rare{rng.randrange(150)}"])
        for _ in range(400)
    ]
    shingle_sets = compute_shingle_sets([text.encode() for text in texts], 1)
    rows = [
        (node, node % 3, shingles.tobytes(), len(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    nodes_df = create_df(
        spark, rows, "node long, component long, shingles binary, weight long"
    )
    keys_by_node = defaultdict(set)
    with Workspace(spark, "prefixes") as workspace:
        postings_df = build_prefix_postings(workspace, nodes_df, similarity)
        labelled_df = postings_df.join(nodes_df.select("node", "component"), "node")
        for posting in apply_size_filter(workspace, labelled_df).collect():
            keys_by_node[posting.node].add(posting.key)

    jaccard_by_pair = {
        (a, b): Fraction(len(set_a & set_b), len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(map(set, shingle_sets)), 2)
        if a % 3 != b % 3
    }
    candidates = {
        (a, b) for a, b in jaccard_by_pair if keys_by_node[a] & keys_by_node[b]
    }
    assert similarity in jaccard_by_pair.values()
    assert {
        pair for pair, jaccard in jaccard_by_pair.items() if jaccard >= similarity
    } <= candidates
    assert len(candidates) < len(jaccard_by_pair)
