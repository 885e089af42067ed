"""Referential integrity checks between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import column, total


def check_referential_integrity(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return one row of counts summarising how ``foreign_key`` matches ``parent_key``.

    A child row has a null key, is an orphan, or is matched. It is also ambiguous if its key is
    duplicated in the parent, which would make a join fan out. Both sides are counted per key in a
    single aggregation, so even a heavily skewed key is shuffled only once per task.
    """
    child_count = F.col("children")
    parent_count = F.col("parents")
    has_key = F.col("key").isNotNull()
    is_orphan = has_key & (parent_count == 0)
    return (
        child_df.select(column(foreign_key).alias("key"), F.lit(True).alias("is_child"))
        .union(parent_df.select(column(parent_key), F.lit(False)))
        .groupBy("key")
        .agg(
            F.count_if("is_child").alias("children"),
            F.count_if(~F.col("is_child")).alias("parents"),
        )
        .agg(
            total(child_count).alias("row_count"),
            total(child_count, where=~has_key).alias("null_key_rows"),
            total(child_count, where=is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
            total(child_count, where=has_key & (parent_count > 1)).alias(
                "ambiguous_rows"
            ),
            F.count_if(has_key & (child_count == 0)).alias("unused_parent_keys"),
        )
    )
