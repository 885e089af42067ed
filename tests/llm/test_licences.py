"""Test licence detection on synthetic files."""

import re

import pytest

from cupel.llm.licence_templates import NOTICES, TEMPLATES, LicenceTemplate, name
from cupel.llm.licences import scan_licences
from tests.llm.corpora import EDGE_CASE_TEXTS, tokenize_alphanumeric, documents
from tests.support.plans import get_query_plan
from tests.support.rows import bag, collect_by_key

MIT_LICENCE_TEXT = NOTICES[0].text


def test_every_template_matches_at_correct_offset(spark):
    texts = [
        "/* Two words\n * " + template.text.upper().replace(" ", "\n * ")
        for template in TEMPLATES
    ]
    matches = collect_by_key(
        scan_licences(documents(spark, texts)), "doc_id", "matches"
    )
    for i, template in enumerate(TEMPLATES):
        assert (i, 2, template.label, 1.0) in matches[i]


def test_edited_notices_match_once_unless_key_phrase_or_too_much_text_is_missing(spark):
    expected = {
        MIT_LICENCE_TEXT.replace("any person", "any person or firm anywhere"): ["mit"],
        MIT_LICENCE_TEXT.replace("Permission is hereby ", "").replace("merge, ", ""): [
            "mit"
        ],
        f"{MIT_LICENCE_TEXT} {'filler ' * 20_000} {MIT_LICENCE_TEXT}": ["mit", "mit"],
        MIT_LICENCE_TEXT.replace("free of charge", "for a charge"): [],
        MIT_LICENCE_TEXT[: MIT_LICENCE_TEXT.index("including")]: [],
        " ".join(sorted(MIT_LICENCE_TEXT.split())): [],
        "MIT's license, a license from MIT, the Apache helicopter": [],
        "MİT license, mit licenseé": [],
    }
    actual = collect_by_key(
        scan_licences(documents(spark, list(expected))), "doc_id", "matches.label"
    )
    assert actual == dict(enumerate(expected.values()))


def test_reports_all_overlapping_matches(spark):
    result_df = scan_licences(
        documents(spark, ["go go go stop go go"]), [name("twice", "go go")]
    )
    assert collect_by_key(result_df, "doc_id", "matches.start", "labels") == {
        0: ([0, 1, 4], ["twice"])
    }


def test_edge_case_texts_have_word_counts_but_no_licence(spark):
    actual = collect_by_key(
        scan_licences(documents(spark, EDGE_CASE_TEXTS)),
        "doc_id",
        "n_words",
        "labels",
        "score",
    )
    assert actual == {
        doc_id: (len(tokenize_alphanumeric(text)), [], 0.0)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    }
    assert bag(scan_licences(documents(spark, ["a", "a"], [None, None])), "doc_id") == {
        (None,): 2
    }
    assert scan_licences(documents(spark, [])).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark, tmp_path):
    documents(spark, [MIT_LICENCE_TEXT]).write.parquet(str(tmp_path / "docs"))
    plan = get_query_plan(
        scan_licences(spark.read.parquet(str(tmp_path / "docs"))).filter("score > 0")
    )
    assert not re.search("Python|Arrow|Exchange|Join|from_json", plan)
    assert plan.count("regexp_extract_all") == 1
    assert "struct<doc_id:bigint,text:string>" in plan


@pytest.mark.parametrize(
    "template",
    [LicenceTemplate("odd", "some words", ("other words",)), name("odd", "of the")],
)
def test_rejects_invalid_templates(spark, template):
    with pytest.raises(ValueError, match="template"):
        scan_licences(documents(spark, []), [template])
