"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration draws a new pseudo-random order and merges every node into its leader: the minimum of
itself and its neighbours in that order. The resulting self-loops are dropped. A constant fraction
of the nodes is removed per iteration, so even a path graph converges in a logarithmic number of
iterations, and converged components need no further work.

Each iteration is checkpointed to shared scratch storage, so losing an executor recomputes at most
one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import explode_records
from cupel.operators.joins import find_hot_keys, salted_join
from cupel.settings import MAX_ROWS_PER_KEY
from cupel.sources.scratch import Workspace, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return the ``component`` and its ``size`` for each ``node`` connected to another node.

    A component is identified by its minimum node. ``edges_df`` has two columns of the same type,
    holding the endpoints of undirected edges.
    """
    a, b = F.col("a"), F.col("b")
    with Workspace(edges_df.sparkSession, "components") as workspace:
        edges = workspace.store(_deduplicate_edges(edges_df.toDF("a", "b")))
        steps: list[tuple[DataFrame, int]] = []
        while edge_count := edges.count():
            adjacency = edges.select(
                explode_records([{"node": a, "other": b}, {"node": b, "other": a}])
            )
            leaders = workspace.store(_choose_leaders(adjacency, step=len(steps)))
            steps.append((leaders, edge_count))
            contracted = _contract(
                edges, leaders, _find_hot_keys(adjacency, "node", edge_count)
            )
            edges = workspace.store(_deduplicate_edges(contracted))
        if not steps:
            return edges.limit(0).selectExpr(
                "a AS node", "a AS component", "0L AS size"
            )

        members, edge_count = steps.pop()
        for leaders, edge_count in reversed(steps):
            final_leaders, hubs = members.toDF("leader", "final"), _find_hot_keys(
                leaders, "leader", edge_count
            )
            joined = salted_join(leaders, final_leaders, ["leader"], hubs, "left")
            members = joined.select(
                "node", F.coalesce("final", "leader").alias("leader")
            )
        members = materialize(members, "members")
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    hubs = _find_hot_keys(members, "leader", edge_count)
    return salted_join(members, components, ["leader"], hubs).drop("leader")


def _find_hot_keys(rows: DataFrame, key: str, edge_count: int) -> dict[int, int]:
    """Return the hot keys of ``rows``, skipping the count if the graph is too small to have any."""
    return (
        find_hot_keys(rows, [key])
        if edge_count > MAX_ROWS_PER_KEY.of(rows.sparkSession)
        else {}
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return canonical_edges.distinct()


def _choose_leaders(adjacency: DataFrame, step: int) -> DataFrame:
    def build_sort_key(col_name: str) -> Column:
        # The first iteration uses natural node order, which collapses stars centred on their minimum node.
        priority = F.xxhash64(F.lit(step), col_name) if step else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(col_name).alias("name"))

    leader = F.min(F.least(build_sort_key("node"), build_sort_key("other")))["name"]
    if step % 3 == 2:
        # Merge leaves into their only neighbour. This collapses any star, but an isolated pair just swaps labels.
        leader = F.when(F.count("*") == 1, F.min("other")).otherwise(leader)
    return adjacency.groupBy("node").agg(leader.alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame, hubs: dict[int, int]) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = salted_join(edges, leaders.toDF(endpoint, "leader"), [endpoint], hubs)
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return edges
