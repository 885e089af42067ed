"""Revenue reports over clean transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import total
from cupel.functions.text import to_ascii_lower
from cupel.operators.duplicates import COPY_COUNT, count_copies
from cupel.operators.joins import join_on
from cupel.operators.metrics import get_grain_name
from cupel.operators.rules import Rule
from cupel.transactions import (
    AMOUNT_COL,
    CATEGORY_COL,
    CUSTOMER_COL,
    DATE_COL,
    ID_COL,
    MONEY_TYPE,
    PAYMENT_COL,
    RECORD,
)

TOTAL_REVENUE = "total_revenue"
TRANSACTION_COUNT = "transaction_count"


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count by date. Null dates form their own group.

    Every clean row has an ID, so ``count(*)`` is used to avoid reading that column, the widest one.
    """
    return silver.groupBy(DATE_COL).agg(
        F.sum(AMOUNT_COL).alias(TOTAL_REVENUE), F.count("*").alias(TRANSACTION_COUNT)
    )


def find_restated_days(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return the dates that were added or changed between two daily revenue reports."""
    baseline_df = previous_df.withColumnsRenamed(
        {TOTAL_REVENUE: "previous_revenue", TRANSACTION_COUNT: "previous_count"}
    )
    is_added = F.col("previous_count").isNull()
    is_changed = (F.col("previous_count") != F.col(TRANSACTION_COUNT)) | (
        F.col("previous_revenue") != F.col(TOTAL_REVENUE)
    )
    change_kind = F.when(is_added, "added").otherwise("restated").alias("change_kind")
    return (
        join_on(current_df, baseline_df, [DATE_COL], "left")
        .filter(is_added | is_changed)
        .select(
            DATE_COL,
            change_kind,
            "previous_revenue",
            "previous_count",
            TOTAL_REVENUE,
            TRANSACTION_COUNT,
        )
    )


def compute_revenue_trend(daily_df: DataFrame) -> DataFrame:
    """Compute rolling 7-day revenue, year-to-date revenue and the missing days before each date.

    Null dates are excluded. The windows process at most one row per calendar day, regardless of
    transaction volume.
    """
    date_window = Window.orderBy(F.unix_date(DATE_COL))
    ytd_window = Window.partitionBy(F.year(DATE_COL)).orderBy(DATE_COL)
    return daily_df.filter(F.col(DATE_COL).isNotNull()).select(
        DATE_COL,
        TOTAL_REVENUE,
        F.sum(TOTAL_REVENUE)
        .over(date_window.rangeBetween(-6, 0))
        .cast(MONEY_TYPE)
        .alias("revenue_7_days"),
        F.sum(TOTAL_REVENUE)
        .over(ytd_window)
        .cast(MONEY_TYPE)
        .alias("revenue_year_to_date"),
        (F.datediff(DATE_COL, F.lag(DATE_COL).over(date_window)) - 1).alias(
            "missing_days_before"
        ),
    )


def compute_revenue_rollup(silver: DataFrame) -> DataFrame:
    """Roll up revenue, transactions and distinct customers by month, category and payment method."""
    dimensions = ["revenue_month", CATEGORY_COL, PAYMENT_COL]
    grain_names = ("total", "month", "category", "payment")
    grains = {name: dimensions[:depth] for depth, name in enumerate(grain_names)}
    return (
        silver.withColumn("revenue_month", F.trunc(DATE_COL, "month"))
        .rollup(*dimensions)
        .agg(
            get_grain_name(grains, dimensions).alias("grain"),
            F.sum(AMOUNT_COL).alias(TOTAL_REVENUE),
            F.count("*").alias(TRANSACTION_COUNT),
            F.count_distinct(CUSTOMER_COL).alias("customer_count"),
        )
        .select(
            "grain", *dimensions, TOTAL_REVENUE, TRANSACTION_COUNT, "customer_count"
        )
    )


def compute_revenue_overstatement(silver: DataFrame) -> DataFrame:
    """Compare reported revenue with deduplicated revenue for each date.

    A record is a duplicate if it was reloaded, or resent with an ID that differs only in case or
    surrounding spaces.
    """
    normalized_df = silver.select(*RECORD).withColumn(
        ID_COL, to_ascii_lower(F.trim(ID_COL))
    )
    overstatement = F.col("reported_revenue") - F.col("unique_revenue")
    return (
        count_copies(normalized_df)
        .groupBy(DATE_COL)
        .agg(
            F.sum(F.col(AMOUNT_COL) * F.col(COPY_COUNT))
            .cast(MONEY_TYPE)
            .alias("reported_revenue"),
            F.sum(COPY_COUNT).alias("reported_count"),
            F.sum(AMOUNT_COL).alias("unique_revenue"),
            F.count("*").alias("unique_count"),
        )
        .withColumn("overstated_revenue", overstatement.cast(MONEY_TYPE))
    )


def compute_rule_impact(silver: DataFrame, rule: Rule) -> DataFrame:
    """Compare daily revenue with and without an additional ``rule`` enabled."""
    return (
        silver.select(DATE_COL, AMOUNT_COL, rule.fails.alias("fails"))
        .groupBy(DATE_COL)
        .agg(
            F.sum(AMOUNT_COL).alias("revenue_without_rule"),
            F.count_if("fails").alias("mismatch_count"),
            total(AMOUNT_COL, where=~F.col("fails")).alias("revenue_with_rule"),
        )
    )
