"""Readers for the shop's tables, and the as-of date used by the queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from cupel.clock import RunClock
from cupel.operators.rules import Rule
from cupel.operators.validation import deduplicate_valid_rows, filter_valid_rows
from cupel.plans.lake import Lake
from cupel.plans.policy import Policy
from cupel.sentiment.scorer import Scorer
from cupel.sentiment.wordlist import word_list_scorer
from cupel.sources.scratch import new_scratch_path
from cupel.transactions import LOAD_TS_COL, RECORD_SCHEMA, SENTIMENT_COL, field_rules

# The last day of the feed.
TODAY = date(2025, 12, 31)

# Cutoff dates that queries use to split the feed into earlier and later periods.
YEAR_START = date(2025, 1, 1)
HALF_YEAR_START = date(2025, 7, 1)
MONTH_START = date(2025, 12, 1)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw bronze transactions accumulated over many loads."""
    schema = StructType([*RECORD_SCHEMA, StructField(LOAD_TS_COL, TimestampNTZType())])
    return _read_table(spark, data_dir, "bronze_transactions", schema)


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV deliveries awaiting ingestion, one row per line."""
    schema = "folder string, file_name string, line_no bigint, line_text string"
    return _read_table(spark, data_dir, "landing_lines", schema)


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the transactions with human-labelled review sentiment."""
    schema = StructType([*RECORD_SCHEMA, StructField(SENTIMENT_COL, StringType())])
    return _read_table(spark, data_dir, "labelled_transactions", schema)


def read_core_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy feed, which has no review or rating columns."""
    return _read_table(spark, data_dir, "core_transactions", RECORD_SCHEMA[:6])


def order_book(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a wholesale order book table, such as ``orders`` or ``lineitem``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_word_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop's list of positive, negative and negation words."""
    return _read_table(spark, data_dir, "sentiment_words", "word string, kind string")


def build_word_list_scorer(spark: SparkSession, data_dir: str) -> Scorer:
    return word_list_scorer(read_word_list(spark, data_dir))


def build_word_list_policy(spark: SparkSession, data_dir: str) -> Policy:
    """Build a policy that applies all validation rules and labels reviews with the word list."""
    return Policy(build_word_list_scorer(spark, data_dir))


def rules() -> list[Rule]:
    """Return the validation rules that apply when no sentiment model is configured."""
    return field_rules(TODAY)


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows that pass ``rules``, including duplicates."""
    return filter_valid_rows(bronze(spark, data_dir), rules())


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated rows that silver holds when no sentiment model is configured."""
    return deduplicate_valid_rows(bronze(spark, data_dir), rules())


def loaded_before(cutoff_date: date) -> Column:
    return F.col(LOAD_TS_COL) < F.lit(cutoff_date).cast(TimestampNTZType())


def clock(spark: SparkSession) -> RunClock:
    return RunClock.now(spark, TODAY)


def create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, new_scratch_path(spark, "lake"))


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
