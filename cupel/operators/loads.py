"""Load-level checks. A load is the set of bronze rows that share an ingestion timestamp."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import explode_records, total
from cupel.functions.hashing import fingerprint
from cupel.operators.duplicates import COPY_COUNT, count_copies
from cupel.operators.rules import Rule
from cupel.operators.validation import fails_any_rule, union_layers
from cupel.transactions import (
    AMOUNT_COL,
    INGESTION_COLUMNS,
    DATE_COL,
    LOAD_TS_COL,
    MONEY_TYPE,
    load_day,
    load_month,
)


def load_verdicts(
    bronze_df: DataFrame, rules: Sequence[Rule], max_invalid_share: float
) -> DataFrame:
    """Return total and invalid row counts per load, marking loads above ``max_invalid_share`` as ``held``."""
    threshold = Fraction(max_invalid_share).limit_denominator(10_000)
    exceeds_threshold = (
        F.col("invalid_rows") * threshold.denominator
        > F.col("row_count") * threshold.numerator
    )
    return (
        bronze_df.select(
            LOAD_TS_COL, fails_any_rule(bronze_df, rules).alias("is_invalid")
        )
        .groupBy(LOAD_TS_COL)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_invalid").alias("invalid_rows"),
        )
        .withColumn("status", F.when(exceeds_threshold, "held").otherwise("published"))
    )


def replayed_loads(bronze_df: DataFrame) -> DataFrame:
    """Count each load's previously seen distinct records and find the load most of them came from.

    Only record fingerprints are shuffled. They are deduplicated first, so the window that finds a
    record's first load holds at most one row per load.
    """
    record_hash = fingerprint(
        name for name in bronze_df.columns if name not in INGESTION_COLUMNS
    )
    is_replayed = F.col("origin") < F.col(LOAD_TS_COL)
    origin_sort_key = F.struct((-F.col("count")).alias("rank"), "origin")
    return (
        bronze_df.select(record_hash.alias("record"), LOAD_TS_COL)
        .distinct()
        .withColumn("origin", F.min(LOAD_TS_COL).over(Window.partitionBy("record")))
        .groupBy(LOAD_TS_COL, "origin")
        .count()
        .groupBy(LOAD_TS_COL)
        .agg(
            F.sum("count").alias("distinct_records"),
            total("count", where=is_replayed).alias("seen_before"),
            F.bool_and(is_replayed).alias("is_full_replay"),
            F.min(F.when(is_replayed, origin_sort_key))["origin"].alias(
                "main_origin_ts"
            ),
        )
    )


def reconcile_loads(
    bronze_df: DataFrame,
    silver_df: DataFrame,
    quarantine_df: DataFrame,
    rules: Sequence[Rule],
) -> DataFrame:
    """Return row counts and amounts per load for bronze, silver, quarantine and dropped duplicates.

    Dropped duplicates are counted from bronze rather than derived as the remainder, so a row missing
    from a stored layer shows up as a load that does not reconcile. ``bronze_df`` must include the
    labels that the rules were evaluated against.
    """
    copy_count = F.col(COPY_COUNT)
    dropped_count = F.when(fails_any_rule(bronze_df, rules), 0).otherwise(
        copy_count - 1
    )
    expected_df = count_copies(bronze_df).select(
        LOAD_TS_COL,
        AMOUNT_COL,
        explode_records(
            [
                {"layer": "bronze", "rows": copy_count},
                {"layer": "dropped", "rows": dropped_count},
            ]
        ),
    )
    stored_df = union_layers(
        silver=silver_df.select(LOAD_TS_COL, AMOUNT_COL),
        quarantine=quarantine_df.select(LOAD_TS_COL, AMOUNT_COL),
    ).withColumn("rows", F.lit(1))
    layer_names = ("bronze", "silver", "quarantine", "dropped")
    layer_filters = {name: F.col("layer") == name for name in layer_names}
    weighted_amount = F.col(AMOUNT_COL) * F.col("rows")
    return (
        expected_df.filter(F.col("rows") > 0)
        .unionByName(stored_df)
        .groupBy(LOAD_TS_COL, "layer")
        .agg(F.sum("rows").alias("rows"), F.sum(weighted_amount).alias("money"))
        .groupBy(LOAD_TS_COL)
        .agg(
            *(
                total("rows", in_layer).alias(f"{name}_rows")
                for name, in_layer in layer_filters.items()
            ),
            *(
                total("money", in_layer).cast(MONEY_TYPE).alias(f"{name}_amount")
                for name, in_layer in layer_filters.items()
            ),
        )
    )


def arrival_lag(bronze_df: DataFrame) -> DataFrame:
    """Summarise the lag in days between transaction date and load date for each load month.

    The percentiles are exact. They are computed from a histogram with one row per month and lag.
    """
    lag = F.col("lag")
    month_window = Window.partitionBy("load_month")
    non_negative_lag_count = F.sum(F.when(lag >= 0, F.col("count")))

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = F.col("up_to_lag") * 100 >= F.col("in_month") * percent
        return F.min(F.when(reaches_percentile, lag)).alias(f"p{percent}_lag_days")

    return (
        bronze_df.groupBy(
            load_month().alias("load_month"),
            F.datediff(load_day(), DATE_COL).alias("lag"),
        )
        .count()
        .withColumn("up_to_lag", non_negative_lag_count.over(month_window.orderBy(lag)))
        .withColumn("in_month", non_negative_lag_count.over(month_window))
        .groupBy("load_month")
        .agg(
            total("count", where=lag.isNull()).alias("undated_rows"),
            total("count", where=lag < 0).alias("early_rows"),
            total("count", where=lag == 0).alias("same_day_rows"),
            total("count", where=lag > 0).alias("late_rows"),
            compute_percentile(90),
            compute_percentile(99),
            F.max(F.when(lag >= 0, lag)).alias("max_lag_days"),
        )
    )


def detect_volume_anomalies(
    bronze_df: DataFrame, baseline_days: int = 28, factor: int = 2
) -> DataFrame:
    """Return the volume and anomaly status of each calendar day from the first load to the last.

    A day with no rows is ``missing``. Other days are ``low`` or ``high`` if their row count differs
    by more than ``factor`` times from the median of the non-empty days in the preceding
    ``baseline_days``. The windows process at most one row per calendar day.
    """
    day = F.col("load_day")
    row_count = F.col("row_count")
    baseline_rows = F.col("usual_rows")
    day_window = Window.orderBy(F.unix_date(day))
    dates_until_next_load = F.sequence(
        day, F.coalesce(F.date_sub(F.lead(day).over(day_window), 1), day)
    )
    has_loads = F.col("calendar_day") == day
    median = F.percentile(F.when(row_count > 0, row_count), 0.5)
    status = (
        F.when(row_count == 0, "missing")
        .when(row_count * factor < baseline_rows, "low")
        .when(row_count > baseline_rows * factor, "high")
        .otherwise("usual")
    )
    return (
        bronze_df.groupBy(LOAD_TS_COL)
        .count()
        .groupBy(load_day().alias("load_day"))
        .agg(F.count("*").alias("load_count"), F.sum("count").alias("row_count"))
        .withColumn("days", dates_until_next_load)
        .withColumn("calendar_day", F.explode("days"))
        .select(
            F.col("calendar_day").alias("load_day"),
            F.when(has_loads, F.col("load_count")).otherwise(0).alias("load_count"),
            F.when(has_loads, row_count).otherwise(0).alias("row_count"),
        )
        .withColumn(
            "usual_rows", median.over(day_window.rangeBetween(-baseline_days, -1))
        )
        .withColumn("status", status)
    )
