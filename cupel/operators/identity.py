"""Entity resolution beyond exact deduplication: conflicting records per id and multiple ids per purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.hashing import fingerprint
from cupel.functions.text import has_text
from cupel.operators.components import connected_components
from cupel.operators.duplicates import get_latest_versions, find_duplicate_candidates
from cupel.operators.joins import find_hot_keys, salted_join
from cupel.sources.scratch import materialize
from cupel.transactions import (
    AMOUNT_COL,
    CATEGORY_COL,
    CUSTOMER_COL,
    DATE_COL,
    ID_COL,
    LOAD_TS_COL,
    RECORD,
    REVIEW_COL,
)

# Source systems send either this value or a blank when the id is missing.
PLACEHOLDER_ID = "N/A"


def find_conflicting_ids(valid_df: DataFrame) -> DataFrame:
    """Return ids that have multiple distinct records, with the columns in which they differ."""

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    differing_cols = [
        F.when(has_conflict(name), name) for name in RECORD if name != ID_COL
    ]
    return (
        find_duplicate_candidates(valid_df.select(*RECORD), [ID_COL])
        .distinct()
        .groupBy(ID_COL)
        .agg(
            F.count("*").alias("version_count"),
            F.concat_ws(",", *differing_cols).alias("differing_columns"),
            F.min(AMOUNT_COL).alias("min_amount"),
            F.max(AMOUNT_COL).alias("max_amount"),
        )
        .filter(F.col("version_count") > 1)
    )


def cluster_duplicate_ids(valid_df: DataFrame) -> DataFrame:
    """Cluster ids that refer to the same purchase, using the minimum id as the cluster id.

    Two ids are linked if they have the same non-null customer, category, amount and date, and the
    same review. An amended id matches several purchases and links them transitively. Each id is
    linked only to the minimum id of its purchase, so n ids produce n - 1 edges rather than all pairs.
    """
    required_cols = [CUSTOMER_COL, CATEGORY_COL, AMOUNT_COL, DATE_COL]
    match_cols = [*required_cols, REVIEW_COL]
    has_real_id = has_text(F.col(ID_COL)) & (F.col(ID_COL) != PLACEHOLDER_ID)
    linkable_df = (
        valid_df.filter(has_real_id)
        .dropna(subset=required_cols)
        .select(ID_COL, *match_cols)
    )
    candidates_df = find_duplicate_candidates(linkable_df, match_cols).withColumn(
        "purchase", fingerprint(match_cols)
    )
    purchase_ids = materialize(
        candidates_df.select("purchase", ID_COL).distinct(), "claims"
    )
    min_ids = purchase_ids.groupBy("purchase").agg(F.min(ID_COL).alias("least_id"))
    edges = salted_join(
        purchase_ids, min_ids, ["purchase"], find_hot_keys(purchase_ids, ["purchase"])
    )
    return connected_components(edges.select(ID_COL, "least_id")).toDF(
        ID_COL, "cluster_id", "cluster_size"
    )


def build_version_history(valid_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each id, with validity ranges based on load timestamps.

    Within a load, the row that sorts highest is used, as in an upsert. A load that leaves the record
    unchanged does not create a new version. Each window partition holds at most one row per load,
    however skewed the id is.
    """
    id_window = Window.partitionBy(ID_COL).orderBy(LOAD_TS_COL)
    attributes = F.struct(*(name for name in RECORD if name != ID_COL))
    return (
        get_latest_versions(
            valid_df.select(*RECORD, LOAD_TS_COL), [ID_COL, LOAD_TS_COL], LOAD_TS_COL
        )
        .withColumn(
            "is_repeat", attributes.eqNullSafe(F.lag(attributes).over(id_window))
        )
        .filter(~F.col("is_repeat"))
        .select(
            *RECORD,
            F.row_number().over(id_window).alias("version_no"),
            F.col(LOAD_TS_COL).alias("valid_from"),
            F.lead(LOAD_TS_COL).over(id_window).alias("valid_until"),
        )
    )
