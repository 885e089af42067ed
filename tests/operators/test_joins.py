"""Tests that broadcast and salted lookups return the same rows and that salting spreads hot keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cupel.operators.joins import can_broadcast, lookup
from cupel.settings import MAX_BROADCAST_BYTES
from tests.support.plans import get_query_plan
from tests.support.rows import bag, create_df

KEYS = ["hot"] * 40 + [None] * 20 + ["unlisted"] * 20 + ["rare", "other"]
LOOKUP_VALUES = {"hot": 1, None: 2, "rare": 3, "unused": 4}
EXPECTED = {
    "inner": [(key, LOOKUP_VALUES[key]) for key in KEYS if key in LOOKUP_VALUES],
    "left": [(key, LOOKUP_VALUES.get(key)) for key in KEYS],
    "left_semi": [(key,) for key in KEYS if key in LOOKUP_VALUES],
    "left_anti": [(key,) for key in KEYS if key not in LOOKUP_VALUES],
}


def run_lookup(spark, how):
    df = create_df(spark, [(key,) for key in KEYS], "key string")
    return lookup(
        df,
        create_df(spark, list(LOOKUP_VALUES.items()), "key string, value int"),
        ["key"],
        how,
    )


@pytest.mark.parametrize("how", EXPECTED)
def test_small_table_is_broadcast(spark, how):
    joined_df = run_lookup(spark, how)
    assert "hashpartitioning" not in get_query_plan(joined_df)
    assert bag(joined_df) == Counter(EXPECTED[how])


@pytest.mark.parametrize("how", EXPECTED)
def test_large_table_uses_salted_join(spark, how, as_if_huge):
    joined_df = run_lookup(spark, how)
    assert "_salt" in get_query_plan(joined_df)
    assert bag(joined_df) == Counter(EXPECTED[how])


def test_hot_key_is_spread_across_partitions(spark, as_if_huge):
    df = spark.range(6_400, numPartitions=32).select(F.lit("hot").alias("key"))
    joined_df = lookup(
        df, create_df(spark, [("hot", 1)], "key string, value int"), ["key"], "left"
    )
    rows_per_partition = bag(joined_df.select(F.spark_partition_id()))
    assert rows_per_partition.total() == 6_400
    assert max(rows_per_partition.values()) < 6_400 / 3


def test_can_broadcast_checks_byte_size_not_just_row_count(spark, configure):
    configure({MAX_BROADCAST_BYTES.key: 1_000})
    assert can_broadcast(create_df(spark, [("short",), (None,)], "text string"))
    assert not can_broadcast(create_df(spark, [("long " * 200,)], "text string"))
