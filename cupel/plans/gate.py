"""Load-level data quality gate.

A high share of invalid rows suggests an upstream fault that also affects the load's valid rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.operators.joins import lookup
from cupel.operators.loads import load_verdicts
from cupel.operators.rules import Rule
from cupel.plans.lake import Lake
from cupel.transactions import LOAD_TS_COL


def apply_quality_gate(
    lake: Lake, df: DataFrame, rules: Sequence[Rule], max_invalid_share: float
) -> DataFrame:
    """Write loads exceeding ``max_invalid_share`` to ``held_loads`` and return the remaining rows.

    In the common case where no load is held, this costs one scan of the columns the rules use.
    """
    verdicts_df = lake.load_verdicts.overwrite(
        load_verdicts(df, rules, max_invalid_share)
    )
    held_df = verdicts_df.filter(F.col("status") == "held").select(
        LOAD_TS_COL, F.lit(True).alias("_held")
    )
    if held_df.isEmpty():
        lake.held_loads.overwrite(df.limit(0))
        return df
    flagged_df = lookup(df, held_df, [LOAD_TS_COL], "left")
    lake.held_loads.overwrite(flagged_df.filter("_held").drop("_held"))
    return flagged_df.filter(F.isnull("_held")).drop("_held")


def get_accepted_load_counts(lake: Lake) -> DataFrame:
    """Return the ``row_count`` of each load that passed ``apply_quality_gate``."""
    return (
        lake.load_verdicts.read().filter(F.col("status") != "held").select("row_count")
    )


def build_quality_gate_report(lake: Lake) -> DataFrame:
    """Return each load's gate status and silver row count after a gated silver run."""
    published_df = (
        lake.silver.read()
        .groupBy(LOAD_TS_COL)
        .agg(F.count("*").alias("published_rows"))
    )
    return (
        lake.load_verdicts.read()
        .join(published_df, LOAD_TS_COL, "left")
        .fillna(0, "published_rows")
    )
