"""Helpers for document tables: reading text, filtering by key and sampling training data.

Ids may be null or duplicated, so the document key is the id plus a hash of the text.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.operators.joins import estimate_size_bytes, lookup
from cupel.sources.scratch import materialize

DOC_KEY_COLUMNS = ["doc_id", "text_hash"]

MEGABYTE = 1 << 20


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small DataFrame if it has too few input files to use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    if (
        MEGABYTE < size_bytes < 8 * MEGABYTE * num_cores
        and len(df.inputFiles()) < num_cores
    ):
        return df.repartition(min(num_cores, math.ceil(size_bytes / MEGABYTE)))
    return df


def doc_key_exprs() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS``."""
    text_hash = F.xxhash64(to_utf8_bytes("text")).alias("text_hash")
    return [F.col("doc_id").cast("long").alias("doc_id"), text_hash]


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected_df`` on the document key, preserving all columns."""
    rejected_keys = materialize(
        rejected_df.select(DOC_KEY_COLUMNS).distinct(), "rejected"
    )
    return lookup(
        _with_doc_key(docs), rejected_keys, DOC_KEY_COLUMNS, "left_anti"
    ).select("document.*")


def select_unique_documents(
    docs: DataFrame, selected_keys: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row of ``docs`` per key in ``selected_keys``, adding its ``extra_columns``.

    ``selected_keys`` must be materialized and have a ``count`` column with the number of rows per
    key. Only rows with duplicate keys are shuffled.
    """

    def join_documents(keys_df: DataFrame) -> DataFrame:
        return lookup(
            _with_doc_key(docs),
            keys_df.select(*DOC_KEY_COLUMNS, *extra_columns),
            DOC_KEY_COLUMNS,
        )

    result_df = join_documents(selected_keys.filter(F.col("count") == 1))
    duplicate_keys = selected_keys.filter(F.col("count") > 1)
    if not duplicate_keys.isEmpty():
        result_df = result_df.unionByName(
            join_documents(duplicate_keys).dropDuplicates(DOC_KEY_COLUMNS)
        )
    return result_df.select("document.*", *extra_columns)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning their ``text`` and ``label``.

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored. Duplicate rows
    count once.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"),
            column(label_column).cast("double").alias("label"),
        )
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
    )
    labelled_keys = docs.groupBy(*doc_key_exprs()).count().join(valid_labels, "doc_id")
    sampled_keys = materialize(
        labelled_keys.orderBy(F.xxhash64("doc_id"), *DOC_KEY_COLUMNS).limit(max_rows),
        "sample",
    )
    return select_unique_documents(
        docs.select("doc_id", "text"), sampled_keys, ["label"]
    )


def _with_doc_key(docs: DataFrame) -> DataFrame:
    return docs.select(
        *doc_key_exprs(), F.struct(*map(column, docs.columns)).alias("document")
    )
