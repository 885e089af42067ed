"""End-to-end CLI tests, from generated files to reports. Malformed lines are synthetic."""

import json

import pytest

from cupel import Lake, summarize
from cupel.cli import main
from cupel.cli.commands import MAX_DISPLAY_ROWS
from cupel.operators.validation import FAILURE_REASON_COL
from cupel.transactions import ID_COL, SEMANTIC_RULE
from tests.support.rows import (
    LABELLED_SCHEMA,
    make_csv_line,
    create_df,
    collect_by_key,
    make_transaction,
    values,
    write_csv,
)

TODAY_ARGS = ("--today", "2025-12-31")


@pytest.fixture
def cupel(spark, capsys):
    """Return a function that runs a CLI command, checks its exit status, and returns its output."""

    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_generated_data_produces_expected_counts(cupel, lake):
    cupel("generate", f"{lake.root}/input", *TODAY_ARGS)
    assert "|ingested               |2000" in cupel("run", lake.root, *TODAY_ARGS)
    counts = dict(summarize(lake).collect())
    assert (counts["clean"], counts["quarantined"]) == (1_500, 400)
    assert counts["duplicate_rows_removed"] == 100

    assert "append to it or reset" in cupel("run", lake.root, *TODAY_ARGS, status=1)

    cupel("run", lake.root, "--reset", "--english-words", *TODAY_ARGS)
    counts = dict(summarize(lake).collect())
    assert (counts["ingested"], counts["clean"], counts["quarantined"]) == (
        2_000,
        1_400,
        500,
    )


def test_stages_run_individually_with_custom_rules(spark, cupel, tmp_path):
    lake = Lake(spark, tmp_path / "lake", "orc")
    lake_args = (lake.root, "--format", "orc")
    rule = {
        "name": "rated",
        "fails_when": "star_rating > 5",
        "columns": [],
        "null_fails": False,
    }
    (tmp_path / "rules.json").write_text(json.dumps([rule]))
    path = write_csv(
        tmp_path / "a.csv",
        make_csv_line("A", review='"a\nb"'),
        make_csv_line("B", stars="9"),
    )

    assert "input" in cupel("bronze", *lake_args, status=1)
    assert "no table is stored" in cupel("gold", *lake_args, status=1)
    bronze_args = (
        "bronze",
        lake.root,
        path,
        "--format",
        "orc",
        "--csv-option",
        "multiLine",
        "true",
    )
    assert "Appended 2 rows" in cupel(*bronze_args)
    assert "Silver holds 1 rows" in cupel(
        "silver", *lake_args, "--rules", tmp_path / "rules.json"
    )
    assert "revenue for 1 dates" in cupel("gold", *lake_args)
    assert "rated" in cupel(
        "show", lake.root, "gold/quarantine_metrics", "--format", "orc"
    )


def test_suggest_output_can_be_used_as_rules_file(cupel, lake, tmp_path):
    lines = [
        make_csv_line(f"T{n:03d}", stars="55" if n == 7 else "4") for n in range(300)
    ]
    cupel("run", lake.root, write_csv(tmp_path / "a.csv", *lines))
    (tmp_path / "rules.json").write_text(cupel("suggest", lake.root))
    cupel("silver", lake.root, "--rules", tmp_path / "rules.json")
    assert collect_by_key(lake.quarantine.read(), ID_COL, FAILURE_REASON_COL) == {
        "T007": "star_rating_known"
    }


def test_malformed_file_is_rejected_audited_and_salvaged(cupel, lake, tmp_path):
    path = write_csv(tmp_path / "drop" / "a.csv", make_csv_line("A"), "cut,short")
    assert "a.csv" in cupel("bronze", lake.root, path, status=1)
    assert "|drop|a.csv|2|1|3|true|" in cupel("audit", path).replace(" ", "")
    assert "field_count" in cupel("bronze", lake.root, path, "--salvage")
    cupel("resume", lake.root)
    assert values(lake.silver.read(), ID_COL) == ["A"]


def test_quality_gate_rollback_and_quarantine_release(cupel, lake, tmp_path):
    path = write_csv(
        tmp_path / "a.csv", make_csv_line("A"), make_csv_line("B", day="2026-01-01")
    )
    cupel("bronze", lake.root, path, path)
    assert "held" in cupel("silver", lake.root, "--max-invalid-share", 0.3, *TODAY_ARGS)
    assert "Wrote 2 rows" in cupel("monitor", lake.root, "--only", "replayed_loads")
    cupel("rollback", lake.root, *TODAY_ARGS)
    assert "Released 1 rows" in cupel("release", lake.root, "--today", "2026-01-01")
    assert values(lake.daily_revenue.read(), "transaction_count") == [1, 1]


def test_merge_classifies_reviews_with_trained_model(spark, cupel, lake, tmp_path):
    examples = [
        make_transaction(review="dire", label="negative"),
        make_transaction(review="fine", label="positive"),
    ]
    create_df(spark, examples, LABELLED_SCHEMA).write.parquet(
        str(tmp_path / "examples")
    )
    assert "negative, positive" in cupel(
        "train", tmp_path / "examples", tmp_path / "model"
    )
    cupel(
        "bronze",
        lake.root,
        write_csv(tmp_path / "a.csv", make_csv_line(review="dire", stars="5")),
    )
    cupel("merge", lake.root, "--model", tmp_path / "model")
    assert collect_by_key(lake.quarantine.read(), ID_COL, FAILURE_REASON_COL) == {
        "T1": SEMANTIC_RULE
    }


def test_stream_resumes_from_checkpoint(cupel, lake, tmp_path):
    for name in ("A", "B"):
        write_csv(
            tmp_path / "inbox" / f"{name}.csv",
            make_csv_line(name),
            make_csv_line(key=""),
        )
        output = cupel("stream", lake.root, tmp_path / "inbox", tmp_path / "checkpoint")
    assert "Silver holds 2 rows and quarantine 2" in output
    assert dict(summarize(lake).collect())["daily_revenue_rows"] == 1
    assert "a stream" in cupel("resume", lake.root, status=1)


def test_audit_writes_all_results_beyond_display_limit(spark, cupel, tmp_path):
    for i in range(MAX_DISPLAY_ROWS + 5):
        write_csv(tmp_path / "drop" / f"{i}.csv", "cut,short")
    assert "105 of 105 files" in cupel(
        "audit", tmp_path / "drop", "--output", tmp_path / "audit"
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 105


def test_increment_is_idempotent_and_erase_nulls_customer_id(
    spark, cupel, lake, tmp_path
):
    for _ in range(2):
        cupel(
            "increment",
            lake.root,
            write_csv(tmp_path / "a.csv", make_csv_line()),
            "--name",
            "monday",
        )
    lake.bronze.read().write.parquet(str(tmp_path / "customers"))
    cupel("erase", lake.root, tmp_path / "customers")
    assert values(lake.bronze.read(), "customer_id") == [None]
