"""Test nearest-neighbour search against a brute-force comparison of all vectors."""

import numpy as np
import pytest

from cupel.llm.neighbours import build_index, nearest
from tests.llm import brute_force
from tests.support.rows import bag, create_df


def make_embeddings_df(spark, rows):
    return create_df(
        spark,
        [(*row, "extra", "extra") for row in rows],
        "vec_id long, embedding array<double>, score string, block string",
    )


@pytest.mark.parametrize(
    ("dimension", "offset"), [(64, 0), (300, 3)], ids=["uniform", "in a cone"]
)
def test_recall_is_high_and_scores_are_exact(spark, dimension, offset):
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            (rng.standard_normal((900, dimension)) + offset) * rng.random((900, 1))
        )
    )
    embeddings_df = make_embeddings_df(spark, list(vectors.items()))
    index_df = build_index(embeddings_df, block_values=60_000)
    neighbours = (
        nearest(index_df, embeddings_df.filter("vec_id % 30 = 0"), block_values=3_000)
        .sort("query_id", "rank")
        .collect()
    )
    expected = {
        (query_id, vec_id): score
        for query_id in range(0, 900, 30)
        for vec_id, score in brute_force.nearest(vectors, query_id, 5)
    }
    hits = [row for row in neighbours if (row.query_id, row.vec_id) in expected]
    assert index_df.count() > 1 and len(hits) >= 0.99 * len(expected)
    assert [row.rank for row in neighbours] == [1, 2, 3, 4, 5] * 30
    assert [row.score for row in hits] == pytest.approx(
        [expected[row.query_id, row.vec_id] for row in hits], abs=1e-14
    )


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(300)]
    )
    neighbours_df = nearest(
        build_index(embeddings_df, block_values=10_000),
        embeddings_df.filter("vec_id = 1"),
        k=3,
    )
    assert set(bag(neighbours_df, "rank", "vec_id")) == {(1, 0), (2, 2), (3, 3)}


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (10, [1e300, 0.0]),
        (10, [1e300, 0.0]),
        (11, [-1e-300, 0.0]),
        (12, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    )
    assert set(bag(nearest(build_index(embeddings_df), embeddings_df))) == {
        (10, 1, 11, -1.0),
        (11, 1, 10, -1.0),
        (11, 2, 10, -1.0),
    }


def test_empty_input_produces_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    assert nearest(build_index(empty_df), empty_df).isEmpty()
