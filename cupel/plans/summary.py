"""Summary statistics computed from a lake's persisted tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.clock import RunClock
from cupel.functions.columns import total
from cupel.operators.metrics import DUPLICATES_REMOVED, FAILED_COUNT, RULE_NAME
from cupel.operators.revenue import TOTAL_REVENUE
from cupel.operators.validation import union_layers
from cupel.plans.bronze import read_bronze_or_empty
from cupel.plans.lake import Lake
from cupel.transactions import (
    AMOUNT_RULE,
    DATE_COL,
    DATE_RULE,
    ID_RULE,
    MONEY_TYPE,
    SILVER_TS_COL,
)

QUARANTINED_COUNT_COL = "quarantined_record_count"


def summarize(lake: Lake, bronze_df: DataFrame | None = None) -> DataFrame:
    """Return row counts for the persisted layers after a full run, one row per measure.

    ``ingested`` equals ``clean + quarantined + clean_copies_dropped``. ``duplicate_rows_removed``
    can exceed ``clean_copies_dropped`` because it also counts duplicates retained in quarantine.
    """
    duplicate_metrics_df = lake.dq_metrics.read().filter(
        F.col(RULE_NAME) == DUPLICATES_REMOVED
    )
    counts_df = _sum_columns(
        ingested=_build_indicator_columns(
            read_bronze_or_empty(lake) if bronze_df is None else bronze_df
        ),
        clean=_build_indicator_columns(lake.silver.read()),
        quarantined=_build_indicator_columns(lake.quarantine.read()),
        duplicate_rows_removed=duplicate_metrics_df.select(FAILED_COUNT),
        daily_revenue_rows=_build_indicator_columns(lake.daily_revenue.read()),
        quarantine_metrics_rows=_build_indicator_columns(
            lake.quarantine_metrics.read()
        ),
    ).withColumn("clean_copies_dropped", F.expr("ingested - clean - quarantined"))
    return counts_df.unpivot([], None, "measure", "row_count")


def compute_layer_totals(lake: Lake) -> DataFrame:
    """Return one row with each layer's current row count and the total reported revenue."""
    return _sum_columns(
        bronze_rows=_build_indicator_columns(read_bronze_or_empty(lake)),
        silver_rows=_build_indicator_columns(lake.silver.read()),
        quarantine_rows=_build_indicator_columns(lake.quarantine.read()),
        total_revenue=lake.daily_revenue.read().select(TOTAL_REVENUE),
    ).withColumn(TOTAL_REVENUE, F.col(TOTAL_REVENUE).cast(MONEY_TYPE))


def compute_increment_totals(lake: Lake, clock: RunClock) -> DataFrame:
    """Return one row with DQ metrics, silver row counts (overall and this run) and gold totals."""
    metrics_df = lake.dq_metrics.read()
    silver_df = lake.silver.read()
    rules_by_alias = {
        "id_failures": ID_RULE,
        "amount_failures": AMOUNT_RULE,
        "date_failures": DATE_RULE,
    }
    count_cols = [
        F.when(F.col(RULE_NAME) == rule_name, F.col(FAILED_COUNT)).alias(alias)
        for alias, rule_name in (
            rules_by_alias | {DUPLICATES_REMOVED: DUPLICATES_REMOVED}
        ).items()
    ]
    return _sum_columns(
        metrics=metrics_df.select(count_cols),
        silver=_build_indicator_columns(
            silver_df, F.col(SILVER_TS_COL) == clock.started
        ).toDF("silver_rows", "stamped_rows"),
        quarantined_rows=lake.quarantine_metrics.read().select(QUARANTINED_COUNT_COL),
        total_revenue=lake.daily_revenue.read().select(TOTAL_REVENUE),
    ).withColumn(TOTAL_REVENUE, F.col(TOTAL_REVENUE).cast(MONEY_TYPE))


def compute_published_totals(
    spark: SparkSession, root: str, file_format: str = "parquet"
) -> DataFrame:
    """Return one row of totals as an external reader sees them, using only paths and file format."""

    def read_table(relative_path: str) -> DataFrame:
        return spark.read.load(f"{root}/{relative_path}", file_format)

    revenue_df = read_table("gold/daily_revenue")
    return _sum_columns(
        **{
            f"{name}_rows": _build_indicator_columns(read_table(name))
            for name in ("bronze", "silver", "quarantine", "dq_metrics")
        },
        daily_revenue_rows=_build_indicator_columns(revenue_df),
        total_revenue=revenue_df.select(TOTAL_REVENUE),
        reported_quarantined_rows=read_table("gold/quarantine_metrics").select(
            QUARANTINED_COUNT_COL
        ),
    ).withColumn(TOTAL_REVENUE, F.col(TOTAL_REVENUE).cast(MONEY_TYPE))


def union_reports(lake: Lake) -> DataFrame:
    """Union the DQ metrics, both gold reports and the count of timestamped silver rows."""
    reports_df = union_layers(
        dq_metrics=lake.dq_metrics.read()
        .select(RULE_NAME, FAILED_COUNT)
        .toDF("item", "record_count"),
        quarantine_metrics=lake.quarantine_metrics.read().toDF("item", "record_count"),
        daily_revenue=lake.daily_revenue.read().withColumnRenamed(
            "transaction_count", "record_count"
        ),
        silver=lake.silver.read().agg(F.count(SILVER_TS_COL).alias("record_count")),
    )
    return reports_df.select(
        F.col("layer").alias("report"), "item", DATE_COL, "record_count", TOTAL_REVENUE
    )


class RunLog:
    """One row of totals per run, collected eagerly before the next run overwrites the files."""

    def __init__(self, spark: SparkSession):
        self._spark, self._rows = spark, []

    def add(self, totals_df: DataFrame) -> None:
        self._rows.append(
            totals_df.select(F.lit(len(self._rows) + 1).alias("run_no"), "*").toArrow()
        )

    def table(self) -> DataFrame:
        return self._spark.createDataFrame(
            pa.concat_tables(self._rows, promote_options="default")
        )


def _build_indicator_columns(df: DataFrame, *conditions: Column) -> DataFrame:
    """Select a constant 1, plus one column per condition that is 1 if true and null otherwise."""
    return df.select(F.lit(1), *(F.when(condition, 1) for condition in conditions))


def _sum_columns(**tables: DataFrame) -> DataFrame:
    """Sum every column in one aggregation. Single-column inputs are aliased to their keyword."""
    tables |= {
        name: df.toDF(name) for name, df in tables.items() if len(df.columns) == 1
    }
    column_names = [name for df in tables.values() for name in df.columns]
    return union_layers(**tables).agg(
        *(total(name).alias(name) for name in column_names)
    )
