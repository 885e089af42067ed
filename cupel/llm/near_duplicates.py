"""Near-duplicate document clustering using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are collapsed into one node. Nodes whose signatures are within
the index's maximum distance share a bucket, and get an edge if their full sets meet the similarity
threshold. Only the connected components are needed, so candidate pairs are never materialized:

1. The first pass compares each node with pivots, the most representative nodes of its buckets. It
   runs in linear time and merges nearly all of any large duplicate cluster.
2. The second pass is exhaustive. It compares any two nodes that share a bucket and are not yet
   connected, which skips the pairs within clusters merged by the first pass. Buckets skewed by
   boilerplate or low-similarity copies are first split with an exact prefix filter.

Both passes work on tiles of bounded size, regardless of bucket size, and emit only spanning edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.llm import packed
from cupel.llm.arrays import (
    sizes_to_offsets,
    find_sorted,
    mix64,
    sum_segments,
    sort_hashes,
    is_run_start,
)
from cupel.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    select_unique_documents,
    ensure_parallelism,
)
from cupel.llm.minhash import MultiIndex, compute_shingle_sets
from cupel.llm.prefixes import build_prefix_postings, apply_size_filter
from cupel.llm.tasks import slice_batches, release_memory, make_text_udf
from cupel.operators.components import connected_components
from cupel.operators.joins import lookup
from cupel.sources.scratch import Workspace, materialize

# A node's weight is its shingle count plus this overhead, which bounds the nodes per tile.
NODE_WEIGHT = 256

# A tile holds one or two slices of a group. Slices shrink when that improves parallelism.
DEFAULT_SLICE_WEIGHT = 1 << 20
MAX_SLICE_SHRINKAGE = 32

# In the first pass, one in this many nodes probes all of its buckets to connect their slices.
PROBE_RATE = 16

# Maximum number of pivot nodes replicated to every slice of an anchor group in the first pass.
MAX_PIVOTS = 8

# Number of candidates verified against a node before pruning those now connected to it.
VERIFY_BATCH_SIZE = 64


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    slice_weight: int = DEFAULT_SLICE_WEIGHT,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents match if the Jaccard index of their shingle sets (see ``compute_shingle_sets``) is at
    least ``similarity``. There are no false positives, and a pair exactly at the threshold is
    missed with a probability of at most 1 in 50,000.

    ``component_id`` is the smallest id in the component, and that document is marked ``kept``. Null
    ids sort last and the text hash breaks ties, so identical rows get the same result. A text with
    no words matches nothing.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "expected at least one word per shingle, and a similarity within (0, 1]"
        )
    join = _HammingJoin(
        MultiIndex.for_similarity(similarity), Fraction(str(similarity))
    )
    texts = docs.select("doc_id", "text")
    with Workspace(docs.sparkSession, "duplicates") as workspace:
        signatures = workspace.store(
            _compute_signatures(texts, shingle_words, join.index)
        )
        nodes = workspace.store(_deduplicate_shingle_sets(signatures))
        postings = _assign_bucket_anchors(
            workspace, _find_shared_postings(nodes, join.index)
        )
        key_counts = workspace.store(
            postings.groupBy("home", "node").agg(F.count("*").alias("keys"))
        )
        node_sets = workspace.store(
            _load_shingle_sets(workspace, texts, nodes, key_counts, shingle_words)
        )
        slice_weight = _get_balanced_slice_weight(node_sets, slice_weight)

        singletons = node_sets.select(
            "node", "weight", F.col("node").alias("component")
        )
        first_pass_labels = join.connect(
            workspace,
            _build_initial_tiles(workspace, key_counts, singletons, slice_weight),
            node_sets,
            singletons,
        )
        candidates = _find_unresolved_candidates(
            workspace, lookup(postings, first_pass_labels, ["node"])
        )
        candidates = _split_skewed_groups(
            workspace, candidates, node_sets, join.similarity, slice_weight
        )
        final_labels = join.connect(
            workspace,
            _build_exhaustive_tiles(workspace, candidates, slice_weight),
            node_sets,
            first_pass_labels,
        )
        return materialize(
            _build_dedup_results(workspace, signatures, nodes, final_labels),
            "duplicates",
        )


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per ``group_near_duplicates`` component."""
    kept_keys = (
        group_near_duplicates(docs, **options)
        .filter("kept")
        .groupBy(DOC_KEY_COLUMNS)
        .count()
    )
    return select_unique_documents(docs, materialize(kept_keys, "kept"))


def _compute_signatures(
    texts: DataFrame, shingle_words: int, index: MultiIndex
) -> DataFrame:
    def fingerprint_batch(batch: list[bytes]) -> dict:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": [
                signature.tobytes() for signature in index.signatures(shingle_sets)
            ],
        }

    schema = "n_shingles long, digest binary, signature binary"
    fingerprint = make_text_udf(texts.sparkSession, fingerprint_batch, schema)(
        "text"
    ).alias("set")
    return (
        ensure_parallelism(texts)
        .select(*doc_key_exprs(), fingerprint)
        .select(*DOC_KEY_COLUMNS, "set.*")
    )


def _doc_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("is_null"), *DOC_KEY_COLUMNS)


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with its ``first`` document."""
    grouped = signatures.filter(F.col("n_shingles") > 0).groupBy("digest", "signature")
    first_docs = grouped.agg(F.min(_doc_sort_key()).alias("first"))
    return first_docs.withColumn("node", F.monotonically_increasing_id())


def _find_shared_postings(nodes: DataFrame, index: MultiIndex) -> DataFrame:
    """Return the (``key``, ``node``) postings whose key is shared by multiple nodes."""
    keys_per_node = index.keys_per_signature
    num_shards = packed.choose_shard_count(
        nodes.sparkSession, nodes.count() * keys_per_node, packed.SHARD_RECORDS
    )

    def partition_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(
            batches, max(packed.SHARD_RECORDS // keys_per_node, 1)
        ):
            keys, order = sort_hashes(
                index.keys(_unpack_signatures(batch, index)).ravel()
            )
            node_ids = batch["node"].to_numpy()[order // keys_per_node]
            run_starts = np.flatnonzero(is_run_start(keys))
            shared = np.flatnonzero(_is_duplicate(keys))
            shard_ids = packed.get_shard_ids(keys[run_starts], num_shards)
            yield packed.partition_records(
                [keys[run_starts], node_ids[run_starts]], shard_ids
            )
            # Keys duplicated within this batch are known to be shared, so they can go to any shard.
            arbitrary_shard_ids = packed.get_shard_ids(
                mix64(node_ids[:1]), num_shards
            ).repeat(len(shared))
            yield packed.partition_records(
                [keys[shared], node_ids[shared]], arbitrary_shard_ids
            )
        release_memory()

    def filter_shared_keys(messages: pa.Table) -> pa.Table:
        keys, node_ids = packed.unpack_messages(messages)
        release_memory()
        sorted_keys, order = sort_hashes(keys.view(np.uint64))
        shared = order[_is_duplicate(sorted_keys)]
        return pa.table({"key": keys[shared], "node": node_ids[shared]})

    messages = nodes.select("node", "signature").mapInArrow(
        partition_postings, packed.MESSAGE_SCHEMA
    )
    return messages.groupBy("shard").applyInArrow(
        filter_shared_keys, "key long, node long"
    )


def _is_duplicate(sorted_keys: np.ndarray) -> np.ndarray:
    is_first = is_run_start(sorted_keys)
    return ~(is_first & np.roll(is_first, -1))


def _unpack_signatures(
    rows: pa.Table | pa.RecordBatch, index: MultiIndex
) -> np.ndarray:
    buffer = b"".join(rows["signature"].to_pylist())
    return np.frombuffer(buffer, np.uint8).reshape(-1, index.symbols)


def _assign_bucket_anchors(workspace: Workspace, postings: DataFrame) -> DataFrame:
    """Deduplicate the postings and add each bucket's anchor node as ``home``.

    The anchor is the node in the bucket with the most collisions, i.e. the largest total size over
    all its buckets. Near-duplicates share most of their keys, and the one closest to the original
    is in most of their large buckets, so grouping buckets by anchor limits each node's fan-out.
    """
    postings = workspace.store(postings.distinct())
    bucket_sizes = workspace.store(postings.groupBy("key").count())
    collisions = (
        lookup(postings, bucket_sizes, ["key"])
        .groupBy("node")
        .agg(F.sum("count").alias("company"))
    )
    scored_postings = lookup(postings, workspace.store(collisions), ["node"])
    anchor = F.max(F.struct("company", "node")).node.alias("home")
    anchors = workspace.store(scored_postings.groupBy("key").agg(anchor))
    anchored_postings = workspace.store(lookup(postings, anchors, ["key"]))
    workspace.release(postings, bucket_sizes, anchors)
    return anchored_postings


def _find_unresolved_candidates(workspace: Workspace, postings: DataFrame) -> DataFrame:
    """Return the labelled nodes of buckets that span multiple components, keyed by anchor."""
    buckets = postings.groupBy("key").agg(
        F.min("home").alias("home"),
        (F.min("component") != F.max("component")).alias("is_mixed"),
    )
    mixed_buckets = workspace.store(buckets.filter("is_mixed").drop("is_mixed"))
    candidates = lookup(postings.drop("home"), mixed_buckets, ["key"])
    return workspace.store(
        candidates.select("home", "node", "weight", "component").distinct()
    )


def _split_skewed_groups(
    workspace: Workspace,
    candidates: DataFrame,
    node_sets: DataFrame,
    similarity: Fraction,
    slice_weight: int,
) -> DataFrame:
    """Regroup the candidates in skewed anchor groups by their rarest shingles.

    A group is skewed if the nodes outside its heaviest component fill multiple slices, because its
    tile count then grows quadratically with its size. Any two such nodes that can match share a new
    group, so an original group is retained only if it has a node that is in no skewed group.
    """
    skewed_groups = workspace.store(
        _compute_group_sizes(candidates, slice_weight)
        .filter("other_slices > 1")
        .select("home")
    )
    if skewed_groups.isEmpty():
        return candidates
    skewed_nodes = workspace.store(
        lookup(candidates, skewed_groups, ["home"]).drop("home").distinct()
    )
    retained_groups = (
        lookup(candidates, skewed_nodes.select("node"), ["node"], "left_anti")
        .select("home")
        .distinct()
    )
    retained_candidates = lookup(candidates, workspace.store(retained_groups), ["home"])

    shingle_sets = lookup(
        node_sets.drop("signature"), skewed_nodes.select("node"), ["node"]
    )
    postings = lookup(
        build_prefix_postings(workspace, shingle_sets, similarity),
        skewed_nodes,
        ["node"],
    )
    # Node ids are non-negative, so their bitwise complements cannot collide with existing anchors.
    postings = apply_size_filter(workspace, postings).withColumn(
        "home", F.bitwise_not("node")
    )
    return workspace.store(
        retained_candidates.unionByName(
            _find_unresolved_candidates(workspace, postings)
        )
    )


def _load_shingle_sets(
    workspace: Workspace,
    texts: DataFrame,
    nodes: DataFrame,
    key_counts: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Re-read the texts and compute full shingle sets for only the nodes that share a key."""

    def serialize_shingle_sets(batch: list[bytes]) -> dict:
        return {
            "shingles": [
                shingles.tobytes()
                for shingles in compute_shingle_sets(batch, shingle_words)
            ]
        }

    candidate_nodes = nodes.join(key_counts.select("node").distinct(), "node")
    candidate_nodes = workspace.store(
        candidate_nodes.select("first.doc_id", "first.text_hash", "node", "signature")
    )
    node_texts = (
        lookup(texts.select(*doc_key_exprs(), "text"), candidate_nodes, DOC_KEY_COLUMNS)
        .drop(*DOC_KEY_COLUMNS)
        .distinct()
    )
    shingles = make_text_udf(
        texts.sparkSession, serialize_shingle_sets, "shingles binary"
    )("text")["shingles"]
    node_sets = node_texts.select("node", "signature", shingles.alias("shingles"))
    return node_sets.withColumn(
        "weight", (F.length("shingles") / 8 + NODE_WEIGHT).cast("long")
    )


def _get_balanced_slice_weight(node_sets: DataFrame, max_weight: int) -> int:
    num_partitions = int(
        node_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    (total_weight,) = node_sets.agg(total("weight")).first()
    return min(
        max_weight,
        max(total_weight // num_partitions, max_weight // MAX_SLICE_SHRINKAGE, 1),
    )


def _get_slice_count(weight: Column, node_count: Column, slice_weight: int) -> Column:
    return F.least(F.ceil(weight / slice_weight), node_count)


def _build_initial_tiles(
    workspace: Workspace, key_counts: DataFrame, labels: DataFrame, slice_weight: int
) -> DataFrame:
    """Assign each node to one slice of the anchor group that holds most of its keys.

    Sampled probe nodes are also assigned to an independently hashed slice in each of their groups.
    A group's pivots are replicated to all of its slices.
    """
    non_anchors = key_counts.filter(F.col("node") != F.col("home"))
    best_anchor = F.max(F.struct("keys", "home")).home.alias("home")
    primary_assignments = non_anchors.groupBy("node").agg(
        best_anchor, F.lit(0).alias("trip")
    )
    probes = non_anchors.filter(F.xxhash64("node") % PROBE_RATE == 0).withColumn(
        "trip", F.lit(1)
    )
    assignments = workspace.store(
        primary_assignments.unionByName(probes.drop("keys")).join(labels, "node")
    )
    num_slices = _get_slice_count(F.sum("weight"), F.count("*"), slice_weight)
    slice_counts = workspace.store(
        assignments.groupBy("home").agg(num_slices.alias("slices"))
    )
    slice_id = F.pmod(F.xxhash64("node", "trip"), "slices")
    members = lookup(assignments, slice_counts, ["home"]).select(
        "home", slice_id.alias("low"), "node"
    )
    all_slice_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    pivots = _select_pivots(key_counts, slice_counts, labels, slice_weight).select(
        "home", all_slice_ids.alias("low"), "node"
    )
    return members.unionByName(pivots).withColumns(
        {"high": F.col("low"), "component": F.col("node")}
    )


def _select_pivots(
    key_counts: DataFrame, slice_counts: DataFrame, labels: DataFrame, slice_weight: int
) -> DataFrame:
    """Select each group's top nodes by key count: up to one per slice, as many as fit in a slice."""
    is_non_anchor = F.col("node") != F.col("home")
    rank = F.col("place")
    rank_window = Window.partitionBy("home").orderBy(
        F.desc("keys"), is_non_anchor, "node"
    )
    top_nodes = key_counts.withColumn("place", F.row_number().over(rank_window)).filter(
        rank <= MAX_PIVOTS
    )
    within_limits = (rank <= F.col("slices")) & (rank * F.col("weight") <= slice_weight)
    return (
        top_nodes.join(slice_counts, "home")
        .join(labels, "node")
        .filter((rank == 1) | within_limits)
    )


def _compute_group_sizes(candidates: DataFrame, slice_weight: int) -> DataFrame:
    """Return each group's heaviest component (``main``) and slice counts for it and the rest."""
    main = F.max(F.struct("weight", "nodes", "component"))
    other_weight = F.sum("weight") - main.weight
    other_nodes = F.sum("nodes") - main.nodes
    return (
        candidates.groupBy("home", "component")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("nodes"))
        .groupBy("home")
        .agg(
            main.component.alias("main"),
            _get_slice_count(main.weight, main.nodes, slice_weight).alias(
                "main_slices"
            ),
            _get_slice_count(other_weight, other_nodes, slice_weight).alias(
                "other_slices"
            ),
        )
    )


def _build_exhaustive_tiles(
    workspace: Workspace, candidates: DataFrame, slice_weight: int
) -> DataFrame:
    """Build tiles covering all node pairs in a group, except pairs within its heaviest component.

    Nodes outside that component fill the group's first slices, and each tile pairs one of those
    slices with a later one.
    """
    group_sizes = _compute_group_sizes(candidates, slice_weight)
    is_main = F.col("component") == F.col("main")
    node_hash = F.xxhash64("node")
    other_slices = F.col("other_slices")
    main_slices = F.col("main_slices")
    slice_id = F.when(is_main, other_slices + F.pmod(node_hash, main_slices)).otherwise(
        F.pmod(node_hash, other_slices)
    )
    partner_count = F.when(is_main, other_slices).otherwise(other_slices + main_slices)
    partner_ids = F.sequence(F.lit(0).cast("long"), partner_count - 1)
    paired = lookup(candidates, workspace.store(group_sizes), ["home"]).withColumn(
        "partner", F.explode(partner_ids)
    )
    return paired.filter(slice_id != F.col("partner")).select(
        "home",
        F.least(slice_id, "partner").alias("low"),
        F.greatest(slice_id, "partner").alias("high"),
        "node",
        "component",
    )


class _HammingJoin:
    """Similarity join that filters by signature Hamming distance and verifies by Jaccard index."""

    def __init__(self, index: MultiIndex, similarity: Fraction):
        self.index = index
        self.similarity = similarity.limit_denominator()

    def connect(
        self,
        workspace: Workspace,
        tiles: DataFrame,
        node_sets: DataFrame,
        labels: DataFrame,
    ) -> DataFrame:
        """Return ``labels`` after merging the components that match within any of the ``tiles``."""
        tiles_with_sets = tiles.join(
            node_sets.drop("weight").hint("shuffle_merge"), "node"
        )
        edges = tiles_with_sets.groupBy("home", "low", "high").applyInArrow(
            lambda tile: self._spanning_links(tile), "a long, b long"
        )
        component_mapping = workspace.store(
            connected_components(edges).selectExpr(
                "node AS component", "component AS united"
            )
        )
        relabelled = lookup(labels, component_mapping, ["component"], "left")
        component = F.coalesce("united", "component").alias("component")
        return workspace.store(relabelled.select("node", "weight", component))

    def _spanning_links(self, tile: pa.Table) -> pa.Table:
        signatures = _unpack_signatures(tile, self.index)
        shingle_sets = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_pylist()
        ]
        components = tile["component"].to_numpy()
        component_ids, first_rows, sizes = np.unique(
            components, return_index=True, return_counts=True
        )
        labels = components.copy()
        is_unvisited = np.ones(len(components), bool)
        for node in np.flatnonzero(components != component_ids[sizes.argmax()]):
            is_unvisited[node] = False
            unconnected = np.flatnonzero(is_unvisited & (labels != labels[node]))
            distances = (signatures[unconnected] != signatures[node]).sum(
                axis=1, dtype=np.uint16
            )
            is_candidate = distances <= self.index.max_distance
            candidates = unconnected[is_candidate][distances[is_candidate].argsort()]
            while len(candidates):
                batch, candidates = (
                    candidates[:VERIFY_BATCH_SIZE],
                    candidates[VERIFY_BATCH_SIZE:],
                )
                matches = batch[
                    self._are_similar(
                        shingle_sets[node], [shingle_sets[other] for other in batch]
                    )
                ]
                if len(matches):
                    labels_to_merge = labels[np.append(matches, node)]
                    labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
                    candidates = candidates[labels[candidates] != labels[node]]
        return pa.table({"a": component_ids, "b": labels[first_rows]}).filter(
            component_ids != labels[first_rows]
        )

    def _are_similar(
        self, shingles: np.ndarray, candidate_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(candidate) for candidate in candidate_sets])
        intersection = sum_segments(
            find_sorted(shingles, np.concatenate(candidate_sets)) >= 0,
            sizes_to_offsets(sizes),
        )
        union = len(shingles) + sizes - intersection
        return (
            intersection * self.similarity.denominator
            >= union * self.similarity.numerator
        )


def _build_dedup_results(
    workspace: Workspace, signatures: DataFrame, nodes: DataFrame, labels: DataFrame
) -> DataFrame:
    labelled_nodes = nodes.join(labels, "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component")
    )
    canonical_docs = workspace.store(
        labelled_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    )
    canonical_by_digest = workspace.store(
        lookup(labelled_nodes, canonical_docs, ["component"]).select("digest", "leader")
    )
    canonical_key = F.coalesce("leader", _doc_sort_key())
    return lookup(
        signatures.drop("signature"), canonical_by_digest, ["digest"], "left"
    ).select(
        *DOC_KEY_COLUMNS,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == _doc_sort_key()).alias("kept"),
    )
