"""Tests for connected components against a pure-Python reference implementation."""

import random
from unittest.mock import patch

import pytest

from cupel.operators import components
from tests.support.rows import create_df, collect_by_key


def compute_reference_components(edges):
    groups = {}
    for a, b in edges:
        if a != b and None not in (a, b):
            merged = groups.get(a, {a}) | groups.get(b, {b})
            groups |= dict.fromkeys(merged, merged)
    return {node: (min(group), len(group)) for node, group in groups.items()}


def compute_spark_components(spark, edges):
    components_df = components.connected_components(
        create_df(spark, edges, "a int, b int")
    )
    return collect_by_key(components_df, "node", "component", "size")


def random_edges(num_edges, nodes):
    rng = random.Random(0)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(num_edges)]


@pytest.mark.parametrize(
    "edges",
    [[], [(1, 1), (2, None), (3, 4), (4, 3), (3, 4)], random_edges(250, nodes=400)],
    ids=["no edges", "loops, nulls and repeats", "random"],
)
def test_components_match_reference_implementation(spark, edges):
    assert compute_spark_components(spark, edges) == compute_reference_components(edges)


def test_long_chain_converges_in_few_iterations(spark):
    chain = [(node, node + 1) for node in range(500)]
    with patch.object(
        components, "_contract", wraps=components._contract
    ) as contract_spy:
        assert compute_spark_components(spark, chain) == compute_reference_components(
            chain
        )
    assert contract_spy.call_count <= 20


def test_salting_high_degree_nodes_does_not_change_result(spark, as_if_huge):
    edges = [
        *((0, leaf) for leaf in range(1, 30)),
        *((99, leaf) for leaf in range(29, 38)),
    ]
    assert compute_spark_components(spark, edges) == compute_reference_components(edges)
