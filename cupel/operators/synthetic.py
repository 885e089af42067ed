"""Synthetic transactions and defect injection, for load testing and verifying rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.hashing import seeded_randint, seeded_choice, row_hash, seeded_uuid
from cupel.operators.sampling import assign_random_splits
from cupel.transactions import (
    AMOUNT_COL,
    CATEGORY_COL,
    CUSTOMER_COL,
    DATE_COL,
    ID_COL,
    PAYMENT_COL,
    RATING_COL,
    RECORD,
    RECORD_SCHEMA,
    REVIEW_COL,
)

# The values that generated transactions are drawn from.
CATEGORIES = ("Electronics", "Home", "Apparel", "Beauty", "Sports")
PAYMENT_METHODS = ("Card", "PayPal", "Bank Transfer", "Wallet")
NUM_CUSTOMERS = 500
MIN_CENTS, MAX_CENTS = 500, 100_000
FIRST_DAY = date(2024, 1, 1)
LAST_DAY = date(2025, 12, 31)

# Two synthetic reviews for each rating, from one star to five.
REVIEW_PHRASES = (
    ("Useless, and it snapped within an hour.", "The worst thing I ordered all year."),
    ("Flimsy, with a wobbly base.", "A bit noisy and the seams frayed."),
    ("It does the job and no more.", "Came on a Tuesday in a brown box."),
    ("Sturdy and handy around the house.", "Nice finish, and I am pleased so far."),
    ("Superb in every way, I love it.", "Flawless, and I recommend it to everyone."),
)

# Number of rows assigned to each defect type, per 19 rows.
DEFECT_SHARES = {
    "duplicate": 1,
    "missing_id": 1,
    "negative_amount": 2,
    "future_date": 1,
    "rating_mismatch": 1,
    "none": 13,
}
NEGATIVE_REVIEW = "Awful, arrived broken."
DEFECT_COL = "defect"

ROWS_PER_TASK = 1_000_000


def synthetic_transactions(
    spark: SparkSession, num_rows: int, seed: int = 42
) -> DataFrame:
    """Generate ``num_rows`` clean transactions. Values depend only on ``row_index`` and ``seed``."""
    row_index = F.col("id")

    def randint(salt: str, low: int, high: int) -> Column:
        return seeded_randint(row_index, seed, salt, low, high)

    rating = randint(RATING_COL, 1, 5)
    phrases = F.lit([phrase for pair in REVIEW_PHRASES for phrase in pair])
    amount = randint(AMOUNT_COL, MIN_CENTS, MAX_CENTS) * F.expr("0.01")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_TASK
    )
    return spark.range(0, num_rows, numPartitions=num_partitions).select(
        row_index.alias("row_index"),
        F.concat_ws(
            "-", F.lit("TXN"), _zero_pad(row_index, 5), seeded_uuid(row_index, seed)
        ).alias(ID_COL),
        F.concat(
            F.lit("CUST-"), _zero_pad(randint(CUSTOMER_COL, 1, NUM_CUSTOMERS), 4)
        ).alias(CUSTOMER_COL),
        seeded_choice(row_index, seed, CATEGORY_COL, CATEGORIES).alias(CATEGORY_COL),
        amount.cast(RECORD_SCHEMA[AMOUNT_COL].dataType).alias(AMOUNT_COL),
        F.date_add(
            F.lit(FIRST_DAY), randint(DATE_COL, 0, (LAST_DAY - FIRST_DAY).days)
        ).alias(DATE_COL),
        seeded_choice(row_index, seed, PAYMENT_COL, PAYMENT_METHODS).alias(PAYMENT_COL),
        F.get(phrases, (rating - 1) * 2 + randint(REVIEW_COL, 0, 1)).alias(REVIEW_COL),
        rating.alias(RATING_COL),
    )


def inject_defects(clean_df: DataFrame, today: date, seed: int = 42) -> DataFrame:
    """Inject defects into distinct, clean transactions in the exact ratios of ``DEFECT_SHARES``.

    Each row gets at most one defect. ``defect`` holds the defect type and ``source_transaction_id``
    holds the original ID, so validation results can be compared with the injected defects.
    """
    defect = F.col(DEFECT_COL)
    days_ahead = seeded_randint(row_hash(clean_df.columns), seed, "days_ahead", 1, 365)
    defects_by_column = {
        ID_COL: ("missing_id", F.lit(None)),
        AMOUNT_COL: ("negative_amount", -F.col(AMOUNT_COL)),
        DATE_COL: ("future_date", F.date_add(F.lit(today), days_ahead)),
        REVIEW_COL: ("rating_mismatch", F.lit(NEGATIVE_REVIEW)),
        RATING_COL: ("rating_mismatch", F.lit(5)),
    }
    corrupted_cols = {
        name: F.when(defect == defect_type, value).otherwise(F.col(name))
        for name, (defect_type, value) in defects_by_column.items()
    }
    num_copies = F.when(defect == "duplicate", 2).otherwise(1)
    return (
        assign_random_splits(clean_df, DEFECT_SHARES, seed, DEFECT_COL)
        .select(F.col(ID_COL).alias("source_transaction_id"), "*")
        .withColumns(corrupted_cols)
        .withColumn(DEFECT_COL, F.explode(F.array_repeat(defect, num_copies)))
    )


def generate_feed_with_defects(
    spark: SparkSession, num_rows: int, today: date, seed: int = 42
) -> DataFrame:
    """Generate ``num_rows`` transactions and inject defects, keeping only the source feed columns."""
    clean_df = synthetic_transactions(spark, num_rows, seed).select(*RECORD)
    return inject_defects(clean_df, today, seed).select(*RECORD)


def _zero_pad(number: Column, width: int) -> Column:
    digits = number.cast("string")
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
