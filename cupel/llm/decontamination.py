"""Detect benchmark contamination in training documents using winnowing.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting"
(SIGMOD 2003). A window's fingerprint is the minimum hash of its k-grams. It depends only on the
window's words, so a window has the same fingerprint in a document as in a benchmark item.

Training fingerprints are pre-filtered with a size-capped Bloom filter of benchmark fingerprints. A
fuller filter gives more false positives but never false negatives. Each hit is expanded to the
windows with that fingerprint, which are verified against the benchmark windows and merged into
spans where they overlap. The corpus is scanned once, and only hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.llm.arrays import (
    to_list_array,
    hash_rows,
    get_run_offsets,
    argsort_groups,
    to_struct_array,
    hash_windows,
)
from cupel.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_key_exprs,
    ensure_parallelism,
    exclude_documents,
)
from cupel.llm.tasks import make_text_udf
from cupel.llm.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from cupel.operators.joins import lookup
from cupel.sources.scratch import materialize

WINDOWS_SCHEMA = "n_words long, windows array<struct<start: long, end: long, fingerprint: long, key: long>>"

# The Bloom filter uses 256 bits per fingerprint, capped at 64 MB. Two bit fields of each
# fingerprint serve as its hash functions.
FILTER_BITS_PER_KEY = 256
MAX_FILTER_ADDRESS_BITS = 29
BLOOM_FILTER_SHIFTS = (0, MAX_FILTER_ADDRESS_BITS)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return each document's overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    The result has one row per row of ``docs``, with these columns:

    - ``doc_id``, ``text_hash`` and ``n_words``;
    - ``spans``: the maximal word ranges [``start``, ``end``) covered by matching windows;
    - ``n_hit``: the number of words in those spans;
    - ``item_ids``: the distinct ids of the matching items, sorted as strings;
    - ``contaminated``: whether ``n_hit`` is positive and at least ``min_percent`` of all words.

    Items without words never match. Items with a null id match but are omitted from ``item_ids``.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    spark = docs.sparkSession
    benchmark_windows = _build_benchmark_windows(benchmark, window_words)
    counts_by_length = dict(benchmark_windows.groupBy("length").count().collect())
    bloom_filter = spark.sparkContext.broadcast(
        _build_bloom_filter(benchmark_windows, sum(counts_by_length.values()))
    )

    def find_candidates(texts: list[bytes]) -> dict:
        words = split_words(texts, NOT_ALPHANUMERIC)
        return _group_windows_by_text(
            words,
            [
                _find_candidate_windows(words, length, bloom_filter.value)
                for length in counts_by_length
            ],
        )

    candidates_col = make_text_udf(spark, find_candidates, WINDOWS_SCHEMA)(
        "text"
    ).alias("found")
    scanned_df = ensure_parallelism(docs.select("doc_id", "text")).select(
        *doc_key_exprs(), candidates_col
    )
    scanned_df = materialize(
        scanned_df.select(
            F.monotonically_increasing_id().alias("row"), *DOC_KEY_COLUMNS, "found.*"
        ),
        "hits",
    )
    hits_df = lookup(
        scanned_df.select("row", F.inline("windows")),
        benchmark_windows,
        ["fingerprint", "key"],
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return scanned_df.join(_compute_coverage(hits_df), "row", "left").select(
        *DOC_KEY_COLUMNS,
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the rows of ``docs`` that ``find_contamination`` flags as contaminated."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def compute_fingerprints(word_keys: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum k-gram hash of each ``length``-word window, for k = length // 2 + 1."""
    gram_size = length // 2 + 1
    gram_hashes = hash_windows(word_keys, gram_size)
    num_windows = max(len(word_keys) - length + 1, 0)
    min_hashes = gram_hashes[:num_windows].copy()
    for offset in range(1, length - gram_size + 1):
        np.minimum(
            min_hashes, gram_hashes[offset : offset + num_windows], out=min_hashes
        )
    return min_hashes


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(texts: list[bytes]) -> dict:
        words = split_words(texts, NOT_ALPHANUMERIC)
        window_lengths = np.minimum(words.counts, window_words)[words.texts]
        window_records = [
            _build_window_records(
                words,
                np.flatnonzero(window_lengths == length),
                length,
                compute_fingerprints(words.keys, length),
            )
            for length in np.unique(window_lengths).tolist()
        ]
        return _group_windows_by_text(words, window_records)

    extracted_col = make_text_udf(
        benchmark.sparkSession, extract_windows, WINDOWS_SCHEMA
    )("text")
    windows_df = benchmark.select(
        F.col("item_id").cast("string"), F.inline(extracted_col["windows"])
    )
    length = (F.col("end") - F.col("start")).alias("length")
    grouped = windows_df.groupBy("fingerprint", "key", length)
    return materialize(
        grouped.agg(F.collect_set("item_id").alias("item_ids")), "benchmark"
    )


def _build_bloom_filter(benchmark_windows: DataFrame, num_keys: int) -> np.ndarray:
    num_bits = 1 << min(
        (FILTER_BITS_PER_KEY * max(num_keys, 1)).bit_length(), MAX_FILTER_ADDRESS_BITS
    )
    bit_indices = [
        F.shiftright("fingerprint", shift).bitwiseAND(num_bits - 1)
        for shift in BLOOM_FILTER_SHIFTS
    ]
    nonzero_cells = (
        benchmark_windows.select(F.explode(F.array(*bit_indices)).alias("address"))
        .groupBy(F.shiftright("address", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(address & 63)))").alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitset


def _find_candidate_windows(
    words: TokenizedTexts, length: int, bloom_filter: np.ndarray
) -> np.ndarray:
    fingerprints = compute_fingerprints(words.keys, length)
    run_offsets = get_run_offsets(fingerprints)
    run_fingerprints = fingerprints[run_offsets[:-1]].view(np.int64)
    is_hit = np.ones(len(run_fingerprints), bool)
    for shift in BLOOM_FILTER_SHIFTS:
        bit_index = (run_fingerprints >> shift) & (64 * len(bloom_filter) - 1)
        is_hit &= (bloom_filter[bit_index >> 6] >> (bit_index & 63)) & 1 == 1
    return _build_window_records(
        words,
        np.flatnonzero(np.repeat(is_hit, np.diff(run_offsets))),
        length,
        fingerprints,
    )


def _build_window_records(
    words: TokenizedTexts, starts: np.ndarray, length: int, fingerprints: np.ndarray
) -> np.ndarray:
    """Return the text index, start, end, fingerprint and hash of each window within one text."""
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    is_within_text = starts + length <= words.bounds[text_indices + 1]
    text_indices, starts = text_indices[is_within_text], starts[is_within_text]
    keys = hash_rows(words.keys[starts + offset] for offset in range(length))
    relative_starts = starts - words.bounds[text_indices]
    return np.stack(
        [
            text_indices,
            relative_starts,
            relative_starts + length,
            fingerprints[starts].view(np.int64),
            keys.view(np.int64),
        ]
    )


def _group_windows_by_text(
    words: TokenizedTexts, window_records: Sequence[np.ndarray]
) -> dict:
    windows = np.concatenate([np.empty((5, 0), np.int64), *window_records], axis=1)
    text_indices, start, end, fingerprint, key = windows[:, argsort_groups(windows[0])]
    window_structs = to_struct_array(
        start=start, end=end, fingerprint=fingerprint, key=key
    )
    offsets = np.searchsorted(text_indices, np.arange(len(words.bounds)))
    return {"n_words": words.counts, "windows": to_list_array(window_structs, offsets)}


def _compute_coverage(hits_df: DataFrame) -> DataFrame:
    """Merge each row's verified windows into spans. Group size is bounded by one document."""
    window_spec = Window.partitionBy("row").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = F.coalesce(F.col("start") > F.col("reached"), F.lit(True))
    span_starts = F.sort_array(F.collect_list(F.when(is_new_span, F.col("start"))))
    span_ends = F.array_append(
        F.sort_array(F.collect_list(F.when(is_new_span, F.col("reached")))),
        F.max("end"),
    )
    new_word_count = F.greatest(F.lit(0), F.col("end") - F.greatest("start", "reached"))
    return (
        hits_df.withColumn("reached", prev_max_end)
        .groupBy("row")
        .agg(
            F.arrays_zip(span_starts, span_ends)
            .cast("array<struct<start: long, end: long>>")
            .alias("spans"),
            F.sum(new_word_count).alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
