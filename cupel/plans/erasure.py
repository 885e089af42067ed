"""Erase customer data from a lake without changing its reported aggregates."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import lookup
from cupel.plans.lake import Lake
from cupel.plans.parallel import run_concurrently
from cupel.sources.scratch import Workspace
from cupel.sources.table import Table
from cupel.transactions import CUSTOMER_COL, REVIEW_COL, load_day


def find_inactive_customers(bronze_df: DataFrame, since: date) -> DataFrame:
    """Return customers with no rows, valid or invalid, loaded on or after ``since``."""
    last_seen_df = (
        bronze_df.dropna(subset=CUSTOMER_COL)
        .groupBy(CUSTOMER_COL)
        .agg(F.max(load_day()).alias("day"))
    )
    return last_seen_df.filter(F.col("day") < since).select(CUSTOMER_COL)


def erase_customers(lake: Lake, customers_df: DataFrame) -> list[str]:
    """Set the customer ID and review to null in every stored row for the given customers.

    ``customers_df`` can be any size. Erasure covers all layers and reports with a customer ID
    column, and deletes the customers' reviews from the label stores. Rejected CSV lines have no
    customer ID to match on and are retained. Only files containing matching rows are rewritten.
    No rows are dropped or deduplicated, so dq_metrics and gold remain accurate; however, a later
    full run will deduplicate rows that have become identical.

    Stale copies written by this process are deleted. The library never deletes data written by
    another run, so the directories containing those copies are returned instead. Erasure is
    complete only after their owner removes them.
    """
    tables = [*lake.layers().values(), *lake.reports()]
    pii_tables = [
        table
        for table in tables
        if table.exists() and CUSTOMER_COL in table.schema.names
    ]
    with Workspace(lake.spark, "erasure") as workspace:
        customer_ids_df = workspace.store(
            customers_df.select(CUSTOMER_COL).dropna().distinct()
        )
        label_stores = [store for store in lake.label_stores() if store.exists()]
        if label_stores and REVIEW_COL in lake.bronze.schema.names:
            matched_df = lookup(
                lake.bronze.read(), customer_ids_df, [CUSTOMER_COL], "left_semi"
            )
            reviews_df = workspace.store(matched_df.select(REVIEW_COL).distinct())
            for store in label_stores:
                _forget(store, reviews_df)
        run_concurrently(
            lake.spark,
            *(partial(_anonymise, table, customer_ids_df) for table in pii_tables),
        )
    cleanup_tables = [
        *pii_tables,
        *label_stores,
        *(table for table in tables if not table.exists()),
    ]
    return [
        directory
        for table in cleanup_tables
        for directory in table.discard_own_leftovers()
    ]


def _anonymise(table: Table, erased: DataFrame) -> None:
    if files := table.files_with(
        lambda df: lookup(df, erased, [CUSTOMER_COL], "left_semi")
    ):
        flags_df = erased.withColumn("_erased", F.lit(True))
        flagged_df = lookup(table.read(files), flags_df, [CUSTOMER_COL], "left")
        pii_columns = [
            name for name in (CUSTOMER_COL, REVIEW_COL) if name in flagged_df.columns
        ]
        masked_columns = {
            name: F.when(F.isnull("_erased"), F.col(name)) for name in pii_columns
        }
        table.replace(files, flagged_df.withColumns(masked_columns).drop("_erased"))


def _forget(store: Table, reviews_df: DataFrame) -> None:
    if files := store.files_with(
        lambda labels_df: lookup(labels_df, reviews_df, [REVIEW_COL], "left_semi")
    ):
        store.replace(
            files, lookup(store.read(files), reviews_df, [REVIEW_COL], "left_anti")
        )
