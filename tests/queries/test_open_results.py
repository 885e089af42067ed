"""Test error bounds, accuracy and invariants for queries with no exact SQL equivalent."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cupel.queries import profiling, quarantine, sentiment, sql, synthetic
from cupel.queries.shop import read_valid_rows
from cupel.transactions import (
    AMOUNT_COL,
    CATEGORY_COL,
    RATING_COL,
    REVIEW_COL,
    SEMANTIC_RULE,
    SENTIMENT_COL,
)
from tests.support.by_hand import compute_reference_clipping
from tests.support.rows import bag, collect_by_key
from tests.support.sql import connect

VALID_ROWS_SQL = f"(SELECT * FROM bronze_transactions WHERE {sql.IS_VALID})"


@pytest.fixture(params=["typical", "odd", "empty"])
def shop(request, data_root, odd_shop, empty_shop):
    return {"typical": data_root / "sf0.001", "odd": odd_shop, "empty": empty_shop}[
        request.param
    ]


@pytest.fixture
def larger_shop(data_root):
    return data_root / "sf0.01"


def run_reference_sql(data_dir, statement):
    with connect(data_dir) as connection:
        return connection.execute(statement).fetchall()


def assert_close_counts(estimates_df, exact_counts):
    estimates = {key: tuple(counts) for key, *counts in estimates_df.collect()}
    assert estimates == {
        key: pytest.approx(tuple(counts), rel=0.05, abs=2)
        for key, *counts in exact_counts
    }


def assert_failure_reasons_match_labels(df):
    labels_by_review = {}
    for review, label, stars, reason in bag(
        df, REVIEW_COL, SENTIMENT_COL, RATING_COL, "dq_failure_reason"
    ):
        assert (label is None) == (not (review or "").strip(" "))
        assert labels_by_review.setdefault(review, label) == label
        assert (SEMANTIC_RULE in (reason or "")) == (label == "negative" and stars == 5)


def test_distinct_profile_is_close_to_exact_counts(spark, shop):
    exact_counts = run_reference_sql(
        shop,
        f"""SELECT {sql.LOAD_MONTH} AS month, count(*), count(DISTINCT transaction_id),
                   count(DISTINCT customer_id), count(DISTINCT customer_review),
                   count(DISTINCT ({sql.RECORD_COLUMNS}))
            FROM bronze_transactions GROUP BY ROLLUP (month)""",
    )
    assert_close_counts(profiling.approx_distinct_profile(spark, shop), exact_counts)


def test_rolling_customers_are_close_to_exact_counts(spark, shop):
    exact_counts = run_reference_sql(
        shop,
        f"""SELECT day, count(DISTINCT customer_id) FILTER (transaction_date = day),
                   count(DISTINCT customer_id)
            FROM (SELECT DISTINCT transaction_date AS day FROM {VALID_ROWS_SQL})
            JOIN {VALID_ROWS_SQL} ON transaction_date BETWEEN day - 27 AND day GROUP BY day""",
    )
    assert_close_counts(profiling.approx_rolling_customers(spark, shop), exact_counts)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, shop):
    statement = f"SELECT {CATEGORY_COL}, list({AMOUNT_COL} ORDER BY {AMOUNT_COL}) FROM {VALID_ROWS_SQL} GROUP BY 1"
    amounts_by_category = dict(run_reference_sql(shop, statement))
    actual = profiling.approx_amount_quantiles(spark, shop).collect()
    assert {row[0]: row.row_count for row in actual} == {
        key: len(amounts) for key, amounts in amounts_by_category.items()
    }
    for category, row_count, *estimates in actual:
        for quantile, estimate in zip((0.01, 0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(amounts_by_category[category], estimate) + 1
            max_rank = bisect_right(amounts_by_category[category], estimate)
            tolerance = row_count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )


def test_frequent_values_include_common_and_exclude_rare_values(spark, shop):
    exact_counts = run_reference_sql(
        shop,
        """SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
           FROM (UNPIVOT bronze_transactions ON transaction_id, customer_id, customer_review)
           GROUP BY name, value""",
    )
    estimates = {
        row[:2]: row[2]
        for row in profiling.approx_frequent_values(spark, shop).collect()
    }
    for name, value, count, total in exact_counts:
        if (name, value) in estimates:
            assert abs(estimates.pop((name, value)) - count) <= total / 1000 <= count
        else:
            assert count <= total / 500
    assert not estimates


def test_suggested_rules_fit_training_rows_and_count_holdout_failures(spark, shop):
    for rule in profiling.rule_suggestions(spark, shop).collect():
        is_failure = F.coalesce(F.expr(rule.fails_when), F.lit(False))
        counts = bag(
            read_valid_rows(spark, shop).select(
                F.expr("_bronze_insert_ts < '2025-07-01'"), is_failure
            )
        )
        assert counts[True, True] <= 0.03 * (counts[True, True] + counts[True, False])
        assert counts[False, True] == rule.failed_record_count


def test_outlier_limits_match_reference_clipping(spark, shop):
    category_amounts = run_reference_sql(
        shop, f"SELECT {CATEGORY_COL}, list({AMOUNT_COL}) FROM {sql.SILVER} GROUP BY 1"
    )
    expected = Counter(
        (category, *compute_reference_clipping(amounts))
        for category, amounts in category_amounts
    )
    assert bag(profiling.amount_outlier_limits(spark, shop)) == expected


def test_all_silver_rows_are_ranked_by_anomaly_score(spark, shop):
    ranked_rows = profiling.transaction_anomaly_scores(spark, shop).collect()
    assert Counter(row[:9] for row in ranked_rows) == Counter(
        run_reference_sql(shop, sql.SILVER)
    )
    scores = sorted(row.anomaly_score for row in ranked_rows)
    for row in ranked_rows:
        assert (
            row.anomaly_rank
            == len(scores) - bisect_right(scores, row.anomaly_score) + 1
        )


def test_extreme_amounts_rank_among_top_anomalies(spark, larger_shop):
    ranked_df = profiling.transaction_anomaly_scores(spark, larger_shop)
    outliers = ranked_df.filter(f"{AMOUNT_COL} NOT BETWEEN 0.02 AND 1000000").collect()
    assert (
        statistics.median(row.anomaly_rank for row in outliers)
        < ranked_df.count() * 0.03
    )
    assert statistics.mode(row.main_aspect for row in outliers) == "amount"


def test_review_sample_has_up_to_twenty_distinct_rows_per_reason(spark, shop):
    quarantined_rows = run_reference_sql(
        shop,
        f"""SELECT DISTINCT {sql.failure_reason_expr(sql.FIELD_RULES)}, * FROM bronze_transactions
            WHERE NOT {sql.IS_VALID}""",
    )
    sample_df = quarantine.quarantine_review_sample(spark, shop)
    assert bag(sample_df.drop("reason_rows")) <= Counter(quarantined_rows)
    reason_counts = Counter(row[0] for row in quarantined_rows).items()
    assert bag(sample_df, "dq_failure_reason", "reason_rows") == {
        pair: min(pair[1], 20) for pair in reason_counts
    }


def test_synthetic_table_matches_bronze_row_count(spark, shop):
    row_count = synthetic.synthetic_transactions(spark, shop).count()
    assert run_reference_sql(shop, "SELECT count(*) FROM bronze_transactions") == [
        (row_count,)
    ]


def test_injected_defect_counts_are_exact(spark, shop):
    records = run_reference_sql(
        shop, f"SELECT DISTINCT {sql.RECORD_COLUMNS} FROM {VALID_ROWS_SQL}"
    )
    rows = synthetic.inject_defects(spark, shop).collect()
    base_count = len(records) // 19
    assert Counter(row.defect for row in rows) == Counter(
        duplicate=2 * base_count,
        missing_id=base_count,
        negative_amount=2 * base_count,
        future_date=base_count,
        rating_mismatch=base_count,
        none=len(records) - 6 * base_count,
    )
    assert {row[1:9] for row in rows if row.defect in ("none", "duplicate")} <= set(
        records
    )
    assert {row.source_transaction_id for row in rows} == {
        record[0] for record in records
    }


def test_every_holdout_example_gets_a_prediction(spark, shop):
    holdout_rows = run_reference_sql(
        shop,
        f"""SELECT transaction_id, customer_review, true_label, true FROM {sql.LABELLED_EXAMPLES}
            WHERE transaction_date >= DATE '2025-07-01'""",
    )
    predictions_df = sentiment.sentiment_model_holdout(spark, shop)
    is_valid_label = F.col("predicted_label").isin(
        "positive", "negative", "neutral", "mixed"
    )
    assert bag(predictions_df.withColumn("predicted_label", is_valid_label)) == Counter(
        holdout_rows
    )


def test_sentiment_model_meets_holdout_accuracy_threshold(spark, larger_shop):
    predictions = sentiment.sentiment_model_holdout(spark, larger_shop).collect()
    assert (
        statistics.fmean(row.true_label == row.predicted_label for row in predictions)
        >= 0.8
    )


def test_every_holdout_rating_is_compared_with_predicted_rating(spark, shop):
    rated_rows = run_reference_sql(
        shop,
        """SELECT transaction_id, customer_review, star_rating FROM bronze_transactions
           WHERE _bronze_insert_ts >= '2025-07-01' AND star_rating BETWEEN 1 AND 5
             AND trim(customer_review, ' ') <> ''""",
    )
    predictions = sentiment.rating_from_review(spark, shop).collect()
    assert Counter(row[:3] for row in predictions) == Counter(rated_rows)
    for *_, stars, predicted_rating, is_mismatch in predictions:
        assert 1 <= predicted_rating <= 5 and is_mismatch == (
            abs(predicted_rating - stars) > 2
        )


def test_predicted_ratings_outperform_mean_baseline(spark, larger_shop):
    predictions = sentiment.rating_from_review(spark, larger_shop).collect()
    mse = statistics.fmean(
        (row.expected_rating - row[RATING_COL]) ** 2 for row in predictions
    )
    assert math.sqrt(mse) < 0.8 * statistics.pstdev(
        row[RATING_COL] for row in predictions
    )


def test_trained_model_labels_cover_bronze_and_determine_failure_reasons(spark, shop):
    result_df = sentiment.silver_promote_learned_sentiment(spark, shop)
    assert bag(result_df, *result_df.columns[:9]) == Counter(
        run_reference_sql(shop, "FROM bronze_transactions")
    )
    assert_failure_reasons_match_labels(result_df)


def test_external_model_labels_cover_bronze_and_determine_routing(spark, shop):
    result_df = sentiment.sentiment_external_model(spark, shop)
    assert set(bag(result_df, *result_df.columns[1:10])) == set(
        run_reference_sql(shop, "FROM bronze_transactions")
    )
    assert result_df.filter(
        "(layer = 'silver') != (dq_failure_reason IS NULL)"
    ).isEmpty()
    assert_failure_reasons_match_labels(result_df)


@pytest.mark.parametrize(
    "query",
    [sentiment.silver_promote_learned_sentiment, sentiment.sentiment_external_model],
)
def test_model_labels_correlate_with_ratings(spark, larger_shop, query):
    rated_df = query(spark, larger_shop).filter(F.col(RATING_COL).isin(1, 2, 4, 5))
    is_negative = (F.col(SENTIMENT_COL) == "negative").cast("int")
    shares_df = rated_df.groupBy((F.col(RATING_COL) < 3).alias("is_low")).agg(
        F.avg(is_negative).alias("n")
    )
    negative_share = collect_by_key(shares_df, "is_low", "n")
    assert negative_share[True] > 0.5 and negative_share[False] < 0.15
