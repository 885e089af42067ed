"""Tests for deduplication, record versioning and clustering of duplicate transaction IDs."""

from datetime import datetime

import pytest

from cupel.functions.hashing import fingerprint, row_hash
from cupel.operators.duplicates import (
    deduplicate,
    get_latest_versions,
    get_new_rows,
    find_duplicate_candidates,
)
from cupel.operators.identity import (
    find_conflicting_ids,
    cluster_duplicate_ids,
    build_version_history,
)
from cupel.transactions import ID_COL, RATING_COL
from tests.support.plans import get_query_plan
from tests.support.rows import bag, create_df, collect_by_key, make_transaction, values

KEY_SEEN_SCHEMA = "key string, seen int"


def test_deduplicate_is_null_safe_and_compares_strings_exactly(spark):
    texts = [None, None, "", " ", "a", "A", "a ", "é", "é"]
    df = create_df(spark, [(text, None) for text in texts], KEY_SEEN_SCHEMA)
    assert bag(deduplicate(df)) == {(text, None): 1 for text in texts}


def test_deduplicate_keeps_minimum_of_ignored_columns(spark):
    df = create_df(
        spark, [("a", 2, 1), ("a", 1, 9), ("b", 3, 3)], f"{KEY_SEEN_SCHEMA}, line int"
    )
    assert set(bag(deduplicate(df.drop("line"), ["seen"]))) == {("a", 1), ("b", 3)}
    assert set(bag(deduplicate(df, ["seen", "line"]))) == {("a", 1, 9), ("b", 3, 3)}


@pytest.mark.parametrize(
    "reduce",
    [deduplicate, lambda df: get_latest_versions(df, ["key"], "seen")],
    ids=["copies", "versions"],
)
def test_hot_keys_are_partially_aggregated_before_shuffle(spark, reduce):
    df = spark.range(100, numPartitions=2).selectExpr(
        "string(id % 2) AS key", "id % 2 AS seen"
    )
    _, before_shuffle = get_query_plan(reduce(df)).split("Exchange")
    assert "Aggregate" in before_shuffle


def test_deduplicate_raises_when_all_columns_are_ignored(spark):
    with pytest.raises(ValueError, match="at least one"):
        deduplicate(create_df(spark, [], KEY_SEEN_SCHEMA), ["key", "seen"])


def test_get_new_rows_excludes_existing_rows(spark):
    incoming_df = create_df(
        spark, [("a", 2), (None, 2), ("b", 3), ("b", 2)], KEY_SEEN_SCHEMA
    )
    existing_df = create_df(spark, [("a", 1), (None, 1), ("c", 1)], KEY_SEEN_SCHEMA)
    assert bag(get_new_rows(incoming_df, existing_df, ignore=["seen"])) == {("b", 2): 1}


def test_duplicate_candidates_include_every_occurrence(spark):
    df = create_df(
        spark,
        [("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1), (None, 2)],
        KEY_SEEN_SCHEMA,
    )
    assert values(find_duplicate_candidates(df, ["key"]), "key") == [
        None,
        None,
        "a",
        "a",
        "a",
    ]


def test_latest_versions_break_ties_by_greatest_row(spark):
    versions = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "b"),
        ("a", 2, "a"),
        ("b", 1, None),
    ]
    latest_df = get_latest_versions(
        create_df(spark, versions, f"{KEY_SEEN_SCHEMA}, note string"), ["key"], "seen"
    )
    assert set(bag(latest_df)) == {("a", 2, "b"), ("b", 1, None)}


@pytest.mark.parametrize("digest", [fingerprint, row_hash])
def test_hashes_distinguish_rows_with_same_concatenation(spark, digest):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        (None, "ab"),
        ("-", "ab"),
    ]
    df = create_df(spark, [*pairs, (None, None), ("1:a", "")], "a string, b string")
    assert df.select(digest(["a", "b"])).distinct().count() == df.count()


def test_null_and_non_null_values_conflict_for_same_id(spark):
    rows = [
        make_transaction("A"),
        make_transaction("A", stars=None, amount="12.00"),
        make_transaction("B"),
    ]
    conflicts_df = find_conflicting_ids(
        create_df(spark, [*rows, make_transaction("B", loaded="2025-04-01")])
    )
    assert collect_by_key(
        conflicts_df, ID_COL, "version_count", "differing_columns"
    ) == {"A": (2, "transaction_amount,star_rating")}


def test_ids_cluster_transitively_through_amendments_but_not_placeholders(spark):
    rows = [
        *(make_transaction(key, amount="10.00") for key in ("C", "B", "N/A")),
        *(make_transaction(key, amount="11.00") for key in ("C", "D")),
        *(make_transaction(key, amount="12.00", review=None) for key in ("D", "A")),
        *(make_transaction(key, amount="13.00") for key in ("X", "N/A", " ")),
        *(make_transaction(key, customer=None) for key in ("Y", "Z")),
    ]
    clusters = collect_by_key(
        cluster_duplicate_ids(create_df(spark, rows)),
        ID_COL,
        "cluster_id",
        "cluster_size",
    )
    assert clusters == dict.fromkeys("ABCD", ("A", 4))


def test_version_history_skips_consecutive_duplicates_but_keeps_reverts(spark):
    ratings_by_day = [(1, 3), (2, 3), (3, None), (4, 1), (4, 3)]
    rows = [
        make_transaction(stars=stars, loaded=f"2025-03-0{day}")
        for day, stars in ratings_by_day
    ]
    history_df = build_version_history(create_df(spark, rows))
    assert collect_by_key(
        history_df, "version_no", RATING_COL, "valid_from", "valid_until"
    ) == {
        1: (3, datetime(2025, 3, 1), datetime(2025, 3, 3)),
        2: (None, datetime(2025, 3, 3), datetime(2025, 3, 4)),
        3: (3, datetime(2025, 3, 4), None),
    }
