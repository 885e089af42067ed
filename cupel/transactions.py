"""Schema, data quality rules and format checks for the e-commerce transaction feed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructType

from cupel.operators.rules import (
    Rule,
    forbidden_combination,
    not_future,
    not_null,
    positive,
)

ID_COL = "transaction_id"
CUSTOMER_COL = "customer_id"
CATEGORY_COL = "product_category"
AMOUNT_COL = "transaction_amount"
DATE_COL = "transaction_date"
PAYMENT_COL = "payment_method"
REVIEW_COL = "customer_review"
RATING_COL = "star_rating"

SENTIMENT_COL = "customer_review_sentiment"
LOAD_TS_COL = "_bronze_insert_ts"
SILVER_TS_COL = "_silver_processed_ts"
METRICS_TS_COL = "_dq_logged_ts"

# Schema of a source record, in file column order.
RECORD_SCHEMA = (
    StructType()
    .add(ID_COL, StringType())
    .add(CUSTOMER_COL, StringType())
    .add(CATEGORY_COL, StringType())
    .add(AMOUNT_COL, DecimalType(10, 2))
    .add(DATE_COL, DateType())
    .add(PAYMENT_COL, StringType())
    .add(REVIEW_COL, StringType())
    .add(RATING_COL, IntegerType())
)
RECORD = tuple(RECORD_SCHEMA.names)

# Ingestion metadata columns in bronze. Only streaming ingestion adds the last two.
INGESTION_COLUMNS = (LOAD_TS_COL, "folder", "file_name")

# Data type for all sums of amounts.
MONEY_TYPE = DecimalType(20, 2)

# Rule names, as they appear in failure reasons and in the metrics table.
ID_RULE = "transaction_id_not_null"
AMOUNT_RULE = "transaction_amount_positive"
DATE_RULE = "transaction_date_not_future"
SEMANTIC_RULE = "SEMANTIC_RATING_MISMATCH"

# Expected source formats and values. Violations produce a warning but are not quarantined.
ID_PATTERN = r"\ATXN-[0-9]{5,}-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"
CUSTOMER_PATTERN = r"\ACUST-[0-9]{4,}\z"
KNOWN_CATEGORIES = (
    "Gadgets",
    "Kitchen",
    "Clothing",
    "Skincare",
    "Outdoors",
    "Toys",
    "Stationery",
    "Furniture",
)
KNOWN_PAYMENT_METHODS = ("Credit", "Debit", "Mobile", "Invoice", "Voucher")
KNOWN_VALUES = {CATEGORY_COL: KNOWN_CATEGORIES, PAYMENT_COL: KNOWN_PAYMENT_METHODS}


def field_rules(today: date | Column) -> list[Rule]:
    """Return the ID, amount and date rules. A null date passes; a null ID or amount fails."""
    return [
        not_null(ID_RULE, ID_COL),
        positive(AMOUNT_RULE, AMOUNT_COL),
        not_future(DATE_RULE, DATE_COL, today),
    ]


def semantic_rule() -> Rule:
    """Return a rule that fails negative five-star reviews. Skipped if either column is missing."""
    # The rating comes first so that a computed label is only evaluated for five-star rows.
    return forbidden_combination(
        SEMANTIC_RULE, {RATING_COL: 5, SENTIMENT_COL: "negative"}
    ).as_optional()


def transaction_rules(today: date | Column) -> list[Rule]:
    """Return all transaction rules, in the order they appear in failure reasons."""
    return [*field_rules(today), semantic_rule()]


def format_checks() -> dict[str, Column]:
    """Map each column with an expected format or domain to the condition its values should meet."""
    return {
        ID_COL: F.col(ID_COL).rlike(ID_PATTERN),
        CUSTOMER_COL: F.col(CUSTOMER_COL).rlike(CUSTOMER_PATTERN),
        RATING_COL: F.col(RATING_COL).between(1, 5),
        **{name: F.col(name).isin(*values) for name, values in KNOWN_VALUES.items()},
    }


def load_day() -> Column:
    """Return the date on which a bronze row was loaded."""
    return F.col(LOAD_TS_COL).cast("date")


def load_month() -> Column:
    """Return the first day of the month in which a bronze row was loaded."""
    return F.trunc(load_day(), "month")
