"""Queries that generate synthetic test data at the scale of the real feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cupel.operators import synthetic
from cupel.operators.duplicates import deduplicate
from cupel.queries import shop
from cupel.transactions import RECORD


def synthetic_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate valid transactions from a fixed seed, matching bronze's row count."""
    return synthetic.synthetic_transactions(spark, shop.bronze(spark, data_dir).count())


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a known number of each defect type into bronze's valid, deduplicated records."""
    records_df = deduplicate(shop.read_valid_rows(spark, data_dir).select(*RECORD))
    return synthetic.inject_defects(records_df, shop.TODAY)
