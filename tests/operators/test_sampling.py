"""Tests that random samples and splits are exactly sized, uniform and independent of partitioning."""

from collections import Counter

import pytest

from cupel.operators.sampling import BUCKET_BITS, assign_random_splits, sample_per_group
from tests.support.plans import get_query_plan
from tests.support.rows import bag, create_df, collect_by_key, values


@pytest.fixture
def rows(spark):
    data = [
        (group, n) for group, size in {"big": 100, None: 3}.items() for n in range(size)
    ]
    return create_df(spark, data, "group string, n int")


def test_sample_returns_requested_size_or_entire_group(rows):
    sample_df = sample_per_group(rows, "group", 5, seed=1)
    assert bag(sample_df, "group", "group_rows") == {("big", 100): 5, (None, 3): 3}
    assert bag(sample_df, "group", "n") <= bag(rows)


def test_sample_depends_on_seed_but_not_partitioning(rows):
    sample = bag(sample_per_group(rows, "group", 5, seed=1))
    assert bag(sample_per_group(rows.repartition(3), "group", 5, seed=1)) == sample
    assert bag(sample_per_group(rows, "group", 5, seed=2)) != sample


def test_sample_applies_partial_limit_before_shuffle(rows):
    assert "5, Partial" in get_query_plan(sample_per_group(rows, "group", 5, seed=1))


def test_sampling_is_uniform(spark):
    df = spark.range(20_000).selectExpr("id div 10 AS group", "id % 10 AS n")
    sample_counts = Counter(values(sample_per_group(df, "group", 3, seed=1), "n"))
    assert sample_counts == pytest.approx(dict.fromkeys(range(10), 600), rel=0.15)


@pytest.mark.parametrize(
    ("size", "expected"),
    [(0, {}), (6, {"rest": 6}), (706, {"one": 100, "two": 200, "rest": 406})],
)
def test_splits_have_exact_sizes_regardless_of_partitioning(spark, size, expected):
    def collect_splits(num_partitions, bucket_bits):
        df = spark.range(size, numPartitions=num_partitions)
        assigned_df = assign_random_splits(
            df, {"one": 1, "two": 2, "rest": 4}, 7, "pile", bucket_bits
        )
        return collect_by_key(assigned_df, "id", "pile")

    baseline_splits = collect_splits(1, BUCKET_BITS)
    assert Counter(baseline_splits.values()) == expected
    assert collect_splits(5, bucket_bits=2) == baseline_splits
