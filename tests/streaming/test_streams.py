"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

from datetime import date
from functools import partial
from itertools import count

import pytest
from pyspark.sql import functions as F

from cupel import Policy, split
from cupel.operators.duplicates import deduplicate
from cupel.operators.metrics import (
    DUPLICATES_REMOVED,
    FAILED_COUNT,
    RULE_NAME,
    quality_metrics,
)
from cupel.operators.revenue import daily_revenue
from cupel.plans.appends import (
    compute_batch_stats,
    build_timestamp_metadata,
    filter_new_rows,
)
from cupel.plans.bronze import append_load
from cupel.sentiment.wordlist import english_word_list, word_list_scorer
from cupel.streaming.reports import start_daily_metrics, start_daily_revenue
from cupel.streaming.runner import MicroBatch, StreamSettings
from cupel.streaming.validation import route, start_deduplication, start_routing
from cupel.transactions import (
    ID_COL,
    LOAD_TS_COL,
    SEMANTIC_RULE,
    SENTIMENT_COL,
    SILVER_TS_COL,
    field_rules,
)
from tests.support.faults import stopping_at, unreadable
from tests.support.odd_shop import generate_edge_case_transactions
from tests.support.plans import get_query_plan
from tests.support.rows import (
    BRONZE_SCHEMA,
    CORE_SCHEMA,
    TODAY,
    bag,
    create_df,
    collect_by_key,
    make_transaction,
    values,
)

# Load timestamps are unordered, so duplicates and rows from the same load span micro-batches.
TRANSACTIONS = generate_edge_case_transactions(240)


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), partitions=2)


@pytest.fixture
def rules(spark):
    return field_rules(TODAY)


@pytest.fixture
def feed(spark, tmp_path, settings):
    """Return a function that writes rows to the stream source and runs a job on all available data."""
    source_dir = tmp_path / "inbox"
    batch_ids = count()

    def write_and_run(job, rows):
        if rows is not None:
            create_df(spark, rows).coalesce(1).write.parquet(
                f"{source_dir}/{next(batch_ids)}"
            )
        stream_df = spark.readStream.schema(BRONZE_SCHEMA).parquet(
            str(source_dir), recursiveFileLookup=True
        )
        job(stream_df, settings).awaitTermination()

    return write_and_run


def feed_with_restart(feed, job, table):
    feed(job, TRANSACTIONS[:80])
    with stopping_at(table):
        feed(job, TRANSACTIONS[80:160])
    feed(job, TRANSACTIONS[160:])


@pytest.mark.parametrize("layer", ["dq_metrics", "quarantine", "silver"])
def test_routing_matches_batch_split(spark, lake, feed, rules, layer):
    feed_with_restart(
        feed, partial(start_routing, lake, today=TODAY), getattr(lake, layer)
    )
    clean_df, quarantine_df = split(create_df(spark, TRANSACTIONS), rules)
    assert bag(
        lake.silver.read()
        .filter(f"{SILVER_TS_COL} IS NOT NULL")
        .drop(SENTIMENT_COL, SILVER_TS_COL)
    ) == bag(clean_df)
    assert bag(lake.quarantine.read().drop(SENTIMENT_COL)) == bag(quarantine_df)
    expected_counts = dict(
        quality_metrics(create_df(spark, TRANSACTIONS), rules).collect()
    ) | {SEMANTIC_RULE: 0}
    assert (
        collect_by_key(lake.dq_metrics.read(), RULE_NAME, FAILED_COUNT)
        == expected_counts
    )


def test_late_row_scans_only_matching_month_partitions(spark, lake):
    monthly_rows = [
        make_transaction(loaded=f"2025-{month:02d}-01") for month in range(1, 13)
    ]
    lake.silver.append(create_df(spark, monthly_rows), by_month_of=LOAD_TS_COL)
    batch_df = create_df(
        spark, [monthly_rows[0], make_transaction(loaded="2025-12-02")]
    )
    new_df = filter_new_rows(batch_df, [lake.silver], LOAD_TS_COL, ID_COL)
    assert (len(new_df.inputFiles()), new_df.count()) == (2, 1)


def test_newer_loads_are_routed_without_scanning_target_tables(
    spark, lake, feed, rules
):
    job = partial(start_routing, lake, today=TODAY)
    first_load, second_load = (
        [
            make_transaction(key, day=None, review=None, loaded=day)
            for key in ("A", "A", None, None)
        ]
        for day in ("2025-03-01", "2025-03-02")
    )
    feed(job, first_load)
    with unreadable(lake.silver, lake.quarantine):
        feed(job, [])
        feed(job, second_load)
    feed(job, second_load)
    clean_df, quarantine_df = split(
        create_df(spark, first_load + second_load * 2), rules
    )
    assert bag(lake.silver.read().drop(SENTIMENT_COL, SILVER_TS_COL)) == bag(clean_df)
    assert bag(lake.quarantine.read().drop(SENTIMENT_COL)) == bag(quarantine_df)
    assert (
        collect_by_key(lake.dq_metrics.read(), RULE_NAME, FAILED_COUNT)[
            DUPLICATES_REMOVED
        ]
        == 8
    )


def test_timestamp_metadata_skips_scan_until_another_job_writes(spark, lake):
    first_df, second_df, third_df = (
        create_df(spark, [make_transaction(loaded=f"2025-03-0{day}")])
        for day in (1, 2, 3)
    )

    def append_with_metadata(df):
        lake.silver.append(
            df,
            build_timestamp_metadata(lake.silver, compute_batch_stats(df, LOAD_TS_COL)),
            LOAD_TS_COL,
        )

    append_with_metadata(first_df)
    plan = get_query_plan(filter_new_rows(third_df, [lake.silver], LOAD_TS_COL, ID_COL))
    assert "FileScan" not in plan and "Broadcast" not in plan
    lake.silver.append(third_df)
    assert filter_new_rows(third_df, [lake.silver], LOAD_TS_COL, ID_COL).isEmpty()
    append_with_metadata(second_df)
    assert filter_new_rows(third_df, [lake.silver], LOAD_TS_COL, ID_COL).isEmpty()


def test_deduplicates_null_timestamp_rows_across_batches(spark, lake):
    null_ts_row = make_transaction("A") | {LOAD_TS_COL: None}
    for batch_id, rows in enumerate(
        ([null_ts_row], [null_ts_row, make_transaction("B")])
    ):
        route(
            lake,
            MicroBatch(create_df(spark, rows), batch_id, "stream"),
            Policy(),
            TODAY,
        )
    assert values(lake.silver.read(), ID_COL) == ["A", "B"]


def test_routing_deduplicates_regardless_of_sentiment_label(spark, lake):
    df = create_df(spark, [make_transaction(review="Great.")])
    labelled_df = df.withColumn(SENTIMENT_COL, F.explode(F.lit(["neutral", "mixed"])))
    route(lake, MicroBatch(labelled_df, 0, "stream"), Policy(keeps_labels=True), TODAY)
    route(
        lake,
        MicroBatch(df, 1, "stream"),
        Policy(word_list_scorer(english_word_list(spark))),
        TODAY,
    )
    assert values(lake.silver.read(), SENTIMENT_COL) == ["mixed"]


@pytest.mark.parametrize("months, coalescing", [(1, True), (1, False), (3, True)])
def test_small_batch_writes_one_file_per_month_partition(
    lake, feed, configure, months, coalescing
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": coalescing})
    rows = [
        make_transaction(f"T{i}", loaded=f"2025-0{i % months + 1}-01")
        for i in range(60)
    ]
    feed(partial(start_routing, lake, today=TODAY), rows)
    assert len(lake.silver.read().inputFiles()) == months


def test_batch_retried_next_day_uses_original_validation_date(lake, feed):
    with stopping_at(lake.silver):
        feed(
            partial(start_routing, lake, today=TODAY),
            [make_transaction(day="2026-01-01")],
        )
    feed(partial(start_routing, lake, today=date(2026, 1, 1)), None)
    assert (lake.silver.read().count(), lake.quarantine.read().count()) == (0, 1)


def test_deduplication_emits_each_record_once(spark, lake, feed, rules):
    records_table = lake.table("records")
    feed_with_restart(
        feed, partial(start_deduplication, records_table, rules=rules), records_table
    )
    clean_df = split(create_df(spark, TRANSACTIONS), rules).clean
    assert bag(records_table.read()) == bag(deduplicate(clean_df.drop(LOAD_TS_COL)))


def test_deduplication_state_survives_failure_after_commit(lake, feed, rules):
    records_table = lake.table("records")
    job = partial(start_deduplication, records_table, rules=rules)
    with stopping_at(records_table, after_write=True):
        feed(job, [make_transaction("A"), make_transaction("A")])
    feed(job, [make_transaction("A", loaded="2025-12-01"), make_transaction("B")])
    assert values(records_table.read(), ID_COL) == ["A", "B"]


@pytest.mark.parametrize("after_write", [False, True])
def test_streaming_revenue_matches_batch_report(spark, lake, feed, rules, after_write):
    job = partial(start_daily_revenue, lake.daily_revenue, rules=rules)
    with stopping_at(lake.daily_revenue, after_write):
        feed(job, TRANSACTIONS[:120])
    feed(job, TRANSACTIONS[120:])
    expected_df = daily_revenue(split(create_df(spark, TRANSACTIONS), rules).clean)
    assert bag(lake.daily_revenue.read()) == bag(expected_df)


def test_streaming_metrics_sum_to_batch_metrics(spark, lake, feed, rules):
    metrics_table = lake.table("live_metrics")
    feed_with_restart(
        feed, partial(start_daily_metrics, metrics_table, rules=rules), metrics_table
    )
    totals_df = metrics_table.read().groupBy(RULE_NAME).sum(FAILED_COUNT)
    assert bag(totals_df) == bag(quality_metrics(create_df(spark, TRANSACTIONS), rules))


def test_table_stream_skips_uncommitted_and_replaced_rows(spark, lake, settings):
    def create_refund_df(key):
        return create_df(spark, [make_transaction(key, amount="-1.00")], CORE_SCHEMA)

    append_load(lake, create_refund_df("before the reset"))
    lake.reset()
    append_load(lake, create_refund_df("A"))
    start_routing(lake, lake.bronze.stream(), settings).awaitTermination()

    with stopping_at(lake.bronze):
        append_load(lake, create_refund_df("never published"))
    append_load(lake, create_refund_df("B"))
    start_routing(lake, lake.bronze.stream(), settings).awaitTermination()
    assert values(lake.quarantine.read(), ID_COL) == ["A", "B"]


def test_stream_with_trigger_interval_keeps_running(spark, lake, tmp_path):
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval="100 milliseconds")
    append_load(lake, create_df(spark, [make_transaction("A")], CORE_SCHEMA))
    query = start_routing(lake, lake.bronze.stream(), settings)
    try:
        query.processAllAvailable()
        append_load(lake, create_df(spark, [make_transaction("B")], CORE_SCHEMA))
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(lake.silver.read(), ID_COL) == ["A", "B"]


def test_lost_checkpoint_does_not_duplicate_rows(spark, lake, settings, tmp_path):
    append_load(lake, create_df(spark, [make_transaction(None)], CORE_SCHEMA))
    start_routing(lake, lake.bronze.stream(), settings).awaitTermination()
    with pytest.raises(Exception, match="filled by another job"):
        start_routing(
            lake, lake.bronze.stream(), StreamSettings(str(tmp_path / "new"))
        ).awaitTermination()
    assert lake.quarantine.read().count() == 1


def test_starting_stream_preserves_session_config(spark, lake, settings):
    append_load(lake, create_df(spark, [make_transaction()], CORE_SCHEMA))
    original_conf = spark.conf.getAll
    start_routing(lake, lake.bronze.stream(), settings).awaitTermination()
    assert spark.conf.getAll == original_conf


def test_routing_rejects_policy_with_ignored_columns(spark, lake, settings):
    with pytest.raises(ValueError, match="whole rows"):
        start_routing(
            lake, create_df(spark, []), settings, Policy(ignore=[LOAD_TS_COL])
        )
