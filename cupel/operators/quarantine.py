"""Quarantine reports: failure reasons, affected customers and resolution status."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import explode_records, total
from cupel.functions.hashing import row_hash
from cupel.operators.duplicates import deduplicate
from cupel.operators.joins import lookup
from cupel.operators.rules import Rule
from cupel.operators.sampling import sample_per_group
from cupel.operators.validation import FAILURE_REASON_COL, fails_any_rule
from cupel.sources.scratch import materialize
from cupel.transactions import (
    AMOUNT_COL,
    CATEGORY_COL,
    CUSTOMER_COL,
    DATE_COL,
    ID_COL,
    LOAD_TS_COL,
    PAYMENT_COL,
)

# Natural key that identifies a purchase when its transaction ID is missing.
PURCHASE_KEY_COLUMNS = (CUSTOMER_COL, CATEGORY_COL, AMOUNT_COL, DATE_COL, PAYMENT_COL)


def reason_counts(quarantine: DataFrame) -> DataFrame:
    """Count rows per combination of failure reasons. A row failing several rules counts once."""
    return quarantine.groupBy(FAILURE_REASON_COL).agg(
        F.count("*").alias("quarantined_record_count")
    )


def sample_for_review(
    quarantine: DataFrame, size: int = 20, seed: int = 42
) -> DataFrame:
    """Sample up to ``size`` distinct rows per failure reason, with each reason's distinct row count."""
    return sample_per_group(
        deduplicate(quarantine), FAILURE_REASON_COL, size, seed, count_as="reason_rows"
    )


def get_resend_status(
    bronze: DataFrame, rules: Sequence[Rule], today: date
) -> DataFrame:
    """Return when each quarantined ID was resolved by a valid row in a later load, and its days open."""
    is_invalid = F.col("is_invalid")
    first_quarantined_ts = F.col("first_quarantined_ts")
    flagged_df = bronze.dropna(subset=ID_COL).withColumn(
        "is_invalid", fails_any_rule(bronze, rules)
    )
    quarantined_ids = (
        flagged_df.filter(is_invalid)
        .groupBy(ID_COL)
        .agg(F.min(LOAD_TS_COL).alias("first_quarantined_ts"))
    )
    resent_ts = F.when(
        ~is_invalid & (F.col(LOAD_TS_COL) > first_quarantined_ts), F.col(LOAD_TS_COL)
    )
    end_date = F.coalesce(F.col("resolved_ts").cast("date"), F.lit(today))
    return (
        lookup(
            flagged_df.select(ID_COL, LOAD_TS_COL, is_invalid),
            materialize(quarantined_ids, "held-ids"),
            [ID_COL],
        )
        .groupBy(ID_COL)
        .agg(
            F.count_if(is_invalid).alias("quarantined_rows"),
            F.min(first_quarantined_ts).alias("first_quarantined_ts"),
            F.min(resent_ts).alias("resolved_ts"),
        )
        .withColumn(
            "days_open", F.datediff(end_date, first_quarantined_ts.cast("date"))
        )
    )


def compute_backlog(status_df: DataFrame) -> DataFrame:
    """Count opened, resolved and still-open IDs per day from the output of ``get_resend_status``.

    Days without changes are omitted. The running total's unpartitioned window processes at most
    one row per calendar day.
    """
    events = explode_records(
        [
            {
                "load_day": F.col("first_quarantined_ts").cast("date"),
                "is_opening": True,
            },
            {"load_day": F.col("resolved_ts").cast("date"), "is_opening": False},
        ]
    )
    net_change = F.col("opened_ids") - F.col("resolved_ids")
    return (
        status_df.select(events)
        .dropna()
        .groupBy("load_day")
        .agg(
            F.count_if("is_opening").alias("opened_ids"),
            F.count_if(~F.col("is_opening")).alias("resolved_ids"),
        )
        .withColumn("open_ids", F.sum(net_change).over(Window.orderBy("load_day")))
    )


def find_missing_id_candidates(bronze: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Find candidate IDs for purchases without one, using valid rows with the same purchase key.

    The ID is recovered if there is exactly one candidate. A semi join on the key hash filters out
    most valid rows. The rest are grouped with the rows missing an ID, avoiding a many-to-many join.
    """
    is_missing_id = F.col(ID_COL).isNull()
    eligible_df = bronze.filter(is_missing_id | ~fails_any_rule(bronze, rules))
    hashed_df = eligible_df.select(
        *PURCHASE_KEY_COLUMNS, ID_COL, row_hash(PURCHASE_KEY_COLUMNS).alias("purchase")
    )
    missing_id_hashes = materialize(
        hashed_df.filter(is_missing_id).select("purchase").distinct(), "purchases"
    )
    return (
        lookup(hashed_df, missing_id_hashes, ["purchase"], "left_semi")
        .groupBy(*PURCHASE_KEY_COLUMNS, ID_COL)
        .count()
        .groupBy(*PURCHASE_KEY_COLUMNS)
        .agg(
            total("count", where=is_missing_id).alias("rows_without_id"),
            F.count(ID_COL).alias("candidate_ids"),
            F.when(F.count(ID_COL) == 1, F.min(ID_COL)).alias("recovered_id"),
        )
        .filter(F.col("rows_without_id") > 0)
    )


def get_top_quarantined_customers(
    bronze: DataFrame, rules: Sequence[Rule], size: int = 100
) -> DataFrame:
    """Return the top ``size`` customers by invalid row count, summing those rows' positive amounts."""
    is_invalid = fails_any_rule(bronze, rules)
    sort_order = [F.desc("quarantined_rows"), F.asc(CUSTOMER_COL)]
    rank = F.row_number().over(Window.orderBy(*sort_order)).alias("customer_rank")
    return (
        bronze.filter(F.col(CUSTOMER_COL).isNotNull())
        .groupBy(CUSTOMER_COL)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_invalid).alias("quarantined_rows"),
            total(AMOUNT_COL, where=is_invalid & (F.col(AMOUNT_COL) > 0)).alias(
                "held_amount"
            ),
        )
        .filter(F.col("quarantined_rows") > 0)
        .orderBy(*sort_order)
        .limit(size)
        .select(CUSTOMER_COL, rank, "row_count", "quarantined_rows", "held_amount")
    )
