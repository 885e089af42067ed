"""Rank clean transactions by anomaly score.

This is a histogram-based outlier score (Goldstein and Dengel, 2012). For each feature of a
transaction, the model counts how often every value occurs in its context, such as a price bin
within a category. A value's surprise is the log ratio of the count of the mode in that context to
its own count, and a row's score is the sum over its features. The largest term explains the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cupel.functions.columns import column, explode_records
from cupel.operators.joins import can_broadcast, join_on, lookup
from cupel.sources.scratch import Workspace, materialize
from cupel.transactions import (
    AMOUNT_COL,
    CATEGORY_COL,
    DATE_COL,
    ID_COL,
    PAYMENT_COL,
    RATING_COL,
    load_day,
    load_month,
)

# Counts alone cannot distinguish a rare price from an extreme one, so each bin beyond this distance
# from the modal bin adds one to the surprise.
NEIGHBOUR_BINS = 3


class AnomalyFeature(NamedTuple):
    """A ``value`` scored against rows with the same ``context``. ``is_band`` marks ordinal bins."""

    context: Column
    value: Column
    is_band: bool = False

    @property
    def pattern(self) -> Column:
        return F.xxhash64(self.context, self.context.isNull(), self.value)


def _build_features() -> dict[str, AnomalyFeature]:
    lag_days = F.datediff(load_day(), DATE_COL)
    global_context = F.lit(0)
    return {
        "amount": AnomalyFeature(
            F.col(CATEGORY_COL), F.floor(F.log2(AMOUNT_COL)), is_band=True
        ),
        "category": AnomalyFeature(global_context, F.col(CATEGORY_COL)),
        "payment_method": AnomalyFeature(load_month(), F.col(PAYMENT_COL)),
        "rating": AnomalyFeature(global_context, F.col(RATING_COL)),
        "arrival_lag": AnomalyFeature(
            global_context, F.signum(lag_days) * F.ceil(F.log10(F.abs(lag_days) + 1))
        ),
        "id_length": AnomalyFeature(global_context, F.length(ID_COL)),
    }


@dataclass(frozen=True)
class AnomalyModel:
    """``patterns`` holds the hash and surprise of each (feature, context, value) combination."""

    patterns: DataFrame

    @classmethod
    def train(cls, silver_df: DataFrame) -> AnomalyModel:
        """Fit the model by counting every pattern in a single scan."""
        observations = explode_records(
            {
                "aspect": name,
                "context": F.xxhash64(feature.context),
                "pattern": feature.pattern,
                "band": feature.value if feature.is_band else 0,
            }
            for name, feature in _build_features().items()
        )
        context_cols = ["aspect", "context"]
        rarity = F.log(F.col("top_count") / F.col("count"))
        excess_distance = F.abs(F.col("band") - F.col("top_band")) - NEIGHBOUR_BINS
        surprise = (rarity + F.greatest(excess_distance, F.lit(0))).alias("surprise")
        with Workspace(silver_df.sparkSession, "anomalies") as workspace:
            counts_df = workspace.store(
                silver_df.select(observations)
                .groupBy(*context_cols, "pattern", "band")
                .count()
            )
            mode = F.max(F.struct("count", "band"))
            modes_df = counts_df.groupBy(context_cols).agg(
                mode["count"].alias("top_count"), mode["band"].alias("top_band")
            )
            patterns_df = lookup(counts_df, modes_df, context_cols).select(
                "aspect", "pattern", surprise
            )
            return cls(materialize(patterns_df, "patterns"))

    def score(self, silver_df: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``main_aspect``, the top contributing feature or null if none.

        A pattern not seen in training gets a higher surprise than any known pattern.
        """
        unseen_surprise = (self.patterns.agg(F.max("surprise")).first()[0] or 0.0) + 1.0
        scored_df = silver_df
        surprises = {}
        use_broadcast = can_broadcast(self.patterns.drop("aspect"))
        for name, feature in _build_features().items():
            lookup_df = self.patterns.filter(F.col("aspect") == name).select(
                F.col("pattern").alias("_pattern"), F.col("surprise").alias(f"_{name}")
            )
            join_fn, lookup_df = (
                (join_on, F.broadcast(lookup_df))
                if use_broadcast
                else (lookup, lookup_df)
            )
            scored_df = join_fn(
                scored_df.withColumn("_pattern", feature.pattern),
                lookup_df,
                ["_pattern"],
                "left",
            )
            surprises[name] = F.coalesce(f"_{name}", F.lit(unseen_surprise))
        max_surprise = F.greatest(*surprises.values())
        top_feature_candidates = [
            F.when(surprise == max_surprise, name)
            for name, surprise in surprises.items()
        ]
        return scored_df.select(
            *map(column, silver_df.columns),
            (F.rint(sum(surprises.values()) * 100) / 100).alias("anomaly_score"),
            F.when(max_surprise > 0, F.coalesce(*top_feature_candidates)).alias(
                "main_aspect"
            ),
        )

    def rank(self, silver_df: DataFrame) -> DataFrame:
        """Score rows and add ``anomaly_rank``: 1 is the most anomalous, and ties share a rank.

        This avoids a global sort. Scores are sums of a few logarithms rounded to two decimals, so
        there are at most about 50,000 distinct values, and ranks are computed from their histogram.
        """
        scored_df = materialize(self.score(silver_df), "scored")
        cumulative_count = F.sum("count").over(Window.orderBy(F.desc("anomaly_score")))
        ranks_df = (
            scored_df.groupBy("anomaly_score")
            .count()
            .select(
                "anomaly_score",
                (cumulative_count - F.col("count") + 1).alias("anomaly_rank"),
            )
        )
        return scored_df.join(F.broadcast(ranks_df), "anomaly_score", "left").select(
            *map(column, scored_df.columns), "anomaly_rank"
        )
