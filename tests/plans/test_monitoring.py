"""Tests for persisted monitoring reports on feed health."""

from cupel import Policy
from cupel.operators.metrics import FAILED_COUNT, RULE_NAME
from cupel.plans.bronze import append_load
from cupel.plans.monitoring import REPORTS, build_reports
from cupel.sentiment.wordlist import english_word_list, word_list_scorer
from cupel.transactions import RECORD_SCHEMA, SEMANTIC_RULE
from tests.support.rows import create_df, collect_by_key, make_transaction, values


def test_reports_apply_policy_and_persist_until_reset(spark, lake, clock):
    rows = [
        make_transaction("A", review="Awful.", stars=5),
        make_transaction("B", category="Toy"),
        make_transaction("B"),
    ]
    for _ in range(2):
        append_load(lake, create_df(spark, rows, RECORD_SCHEMA))

    reports = build_reports(
        lake, clock, Policy(word_list_scorer(english_word_list(spark)))
    )
    assert all(lake.report(name).exists() for name in REPORTS)
    failure_counts_df = reports["failure_spikes"].groupBy(RULE_NAME).sum(FAILED_COUNT)
    assert dict(failure_counts_df.collect())[SEMANTIC_RULE] == 2
    assert values(reports["replayed_loads"], "is_full_replay") == [False, True]
    assert collect_by_key(
        reports["corrections"], "offending_value", "suggested_value"
    ) == {"Toy": "Toys"}

    lake.reset()
    assert not any(lake.report(name).exists() for name in REPORTS)
