"""An exact filter for sets that have much in common: they are indexed by their rarest shingles.

After Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (WWW 2008).
All sets put their shingles in one order, rarest first. Two sets share nothing before their first
common shingle, so its place limits their overlap. Boilerplate comes last, where too little is left
for a link, and so brings no sets together.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm import packed
from cupel.llm.arrays import bounds_of, find, owners, pick
from cupel.llm.packed import Records, Row, ShardedTable, pack, unpack
from cupel.llm.tasks import release_memory
from cupel.operators.joins import lookup
from cupel.settings import overridden
from cupel.sources.scratch import Workspace

FIELDS = ["key", "node", "size", "reach"]


def prefix_postings(
    work: Workspace, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    """Each shingle, as ``key``, that can be the first that a ``node`` shares with a similar one.

    ``sets`` have a ``node``, its ``shingles`` and their ``weight``. A posting tells the ``size`` of
    the node's set, and its ``reach``: the greatest size that the other set can then have.
    """
    (weight,) = sets.agg(total("weight")).first()
    shards = packed.shard_count(sets.sparkSession, weight, packed.SHARD_RECORDS)

    def route(keys: Records) -> np.ndarray:
        return packed.shard_of(keys[0], shards)

    with overridden(sets.sparkSession, packed.SETTINGS):
        dealt = sets.withColumn("sender", F.pmod(F.xxhash64("node"), F.lit(shards)))
        blocks = dealt.groupBy("sender").applyInArrow(
            _block, "sender long, nodes binary, shingles binary"
        )
        blocks = work.store(blocks, **packed.PARQUET)
        counts = packed.sum_by_key(
            blocks,
            lambda block: (_shingles(block), None),
            route,
            _repeated,
            "counts binary",
        )
        counts = work.store(counts, **packed.PARQUET)
        prefixes, replies = ShardedTable(counts, route, _counts).join(
            work,
            blocks,
            _shingles,
            lambda block, answers: _prefixes(block, answers[0], similarity),
            ", ".join(f"{name} array<long>" for name in FIELDS),
        )
        postings = work.store(prefixes.select(F.inline(F.arrays_zip(*FIELDS))))
    work.release(blocks, counts, *replies)
    return postings


def within_reach(work: Workspace, postings: DataFrame) -> DataFrame:
    """The ``prefix_postings`` whose sizes allow a link to a node of another ``component``."""
    size, reach = F.col("size"), F.col("reach")
    reaching = work.store(_matched(work, postings, offer=-size, need=-reach))
    return work.store(_matched(work, reaching, offer=reach, need=size))


def _matched(
    work: Workspace, postings: DataFrame, offer: Column, need: Column
) -> DataFrame:
    """The postings whose ``need`` is met by another component's ``offer`` under the same key."""
    place = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("offer"), "component")
    )
    best_two = (
        postings.groupBy("key", "component")
        .agg(F.max(offer).alias("offer"))
        .withColumn("place", place)
        .filter(F.col("place") <= 2)
        .groupBy("key")
        .agg(
            F.min_by("component", "place").alias("leader"),
            F.max("offer").alias("best"),
            F.max(F.when(F.col("place") == 2, F.col("offer"))).alias("second"),
        )
        .filter(F.col("second").isNotNull())
    )
    is_leader = F.col("component") == F.col("leader")
    offered = F.when(is_leader, F.col("second")).otherwise(F.col("best"))
    matched = lookup(postings, work.store(best_two), ["key"]).filter(offered >= need)
    return matched.select(postings.columns)


def _block(sets: pa.Table) -> pa.Table:
    shingles = sets["shingles"].to_pylist()
    nodes = pack(
        [sets["node"].to_numpy(), np.array([len(some) // 8 for some in shingles])]
    )
    block = {
        "sender": sets["sender"][0].as_py(),
        "nodes": nodes,
        "shingles": b"".join(shingles),
    }
    return pa.Table.from_pylist([block])


def _shingles(block: Row) -> Records:
    release_memory()
    return np.frombuffer(block["shingles"], np.int64)[None]


def _repeated(shingles: Records, counts: np.ndarray) -> Row:
    return {
        "counts": np.stack([shingles[0], counts]).compress(counts > 1, axis=1).tobytes()
    }


def _counts(shard: Row, asked: Records) -> list[np.ndarray]:
    release_memory()
    shingles, counts = np.frombuffer(shard["counts"], np.uint64).reshape(2, -1)
    return [pick(counts, find(shingles, asked[0].view(np.uint64)), 1)]


def _prefixes(block: Row, counts: np.ndarray, similarity: Fraction) -> Row:
    nodes, sizes = unpack(block["nodes"])
    bounds = bounds_of(sizes)
    owner = owners(bounds)
    # The sort is stable, so equally rare shingles keep the order of their hashes in every set.
    order = np.lexsort([counts, owner])
    left = bounds[1:][owner] - np.arange(len(owner))
    share, whole = similarity.as_integer_ratio()
    places = np.flatnonzero(
        (left * whole >= sizes[owner] * share) & (counts[order] > 1)
    )
    owner = owner[places]
    return {
        "key": _shingles(block)[0, order[places]],
        "node": nodes[owner],
        "size": sizes[owner],
        "reach": left[places] * (whole + share) // share - sizes[owner],
    }
