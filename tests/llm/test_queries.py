"""Test the predefined corpus queries and the pipeline on the sample tables."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from cupel.llm import queries, sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    generate_sentences,
    tokenizer_path,
)
from tests.support.rows import create_df, collect_by_key
from tests.support.sql import assert_matches_sql


@pytest.fixture(scope="module")
def small(data_root):
    return data_root / "sf0.001"


@pytest.fixture(scope="module")
def texts(small):
    return read_column_by_id(small / "documents.parquet", "text")


def read_column_by_id(path, column):
    table = pq.read_table(path)
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def is_in_holdout_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


@pytest.mark.parametrize(
    ("query", "statement", "further"),
    [
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP_SQL, []),
        (queries.licence_labels, sql.LICENCE_NAMES_SQL, ["labels", "score"]),
    ],
    ids=["benchmark", "licences"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement, further):
    data_dir = data_root / "sf0.01"
    assert_matches_sql(query(spark, str(data_dir)).drop(*further), statement, data_dir)


def test_language_model_trains_on_six_folds_and_scores_all_documents(
    spark, small, texts
):
    reference = brute_force.KatzBackoffModel(
        [text for doc_id, text in texts.items() if not is_in_holdout_fold(doc_id, 7)], 3
    )
    rows = queries.language_model_scores(spark, str(small)).collect()
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            is_in_holdout_fold(row.doc_id, 7),
            reference.words.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(texts[row.doc_id])
        )


@pytest.mark.parametrize(
    ("query", "label", "verdict", "least"),
    [
        (queries.toxicity_scores, "toxic", "predicted", 0.9),
        (queries.quality_scores, "quality", "kept", 0.97),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, data_root, query, label, verdict, least
):
    true_labels = read_column_by_id(data_root / "sf0.1" / "labels.parquet", label)
    predictions = collect_by_key(
        query(spark, str(data_root / "sf0.1")).filter("held_out"), "doc_id", verdict
    )
    assert all(is_in_holdout_fold(doc_id, 4) for doc_id in predictions)
    for class_id in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == class_id
                    for doc_id in predictions
                    if true_labels.get(doc_id) == class_id
                ]
            )
            >= least
        )


def test_near_duplicate_groups_match_brute_force(spark, small, texts):
    groups_df = queries.near_duplicate_groups(spark, str(small))
    expected = brute_force.find_near_duplicates(texts, 2)
    assert collect_by_key(
        groups_df, "doc_id", "n_shingles", "component_id", "kept"
    ) == {
        doc_id: (n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in expected.items()
    }


def test_token_counts_match_sentencepiece(spark, small, texts):
    reference = SentencePieceProcessor(
        model_file=tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)
    )
    counts = {doc_id: len(reference.encode(text)) for doc_id, text in texts.items()}
    actual = collect_by_key(
        queries.token_counts(spark, str(small)), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == {doc_id: (count, count > 4096) for doc_id, count in counts.items()}


def test_nearest_embeddings_match_brute_force(spark, small):
    vectors = {
        vec_id: np.array(embedding)
        for vec_id, embedding in read_column_by_id(
            small / "embeddings.parquet", "embedding"
        ).items()
    }
    neighbours = (
        queries.nearest_embeddings(spark, str(small)).sort("query_id", "rank").collect()
    )
    assert [(row.query_id, row.vec_id) for row in neighbours] == [
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 50 == 0
        for vec_id, _ in brute_force.nearest(vectors, query_id, 5)
    ]


def test_token_shard_ids_match_reference_tokenizer(spark, small, texts):
    reference = Tokenizer.from_file(tokenizer_path(queries.BYTE_TOKENIZER_FILE))
    start = 0
    expected = {}
    for doc_id, text in texts.items():
        ids = np.array(
            [*reference.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        expected[doc_id], start = (start, len(ids), zlib.crc32(ids)), start + len(ids)
    result_df = queries.token_shard_round_trip(spark, str(small))
    assert (
        collect_by_key(result_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_byte_pair_digests_match_tiktoken(spark, small, texts):
    reference = brute_force.load_tiktoken_encoding(
        tokenizer_path(queries.MULTILINGUAL_RANKS_FILE)
    )
    expected = {}
    for doc_id, text in texts.items():
        ids = reference.encode_ordinary(text)
        expected[doc_id] = (
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (",".join(map(str, ids)), text)
            ),
        )
    result_df = queries.byte_pair_round_trip(spark, str(small))
    assert (
        collect_by_key(result_df, "doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
        == expected
    )


def test_pipeline_removes_only_injected_bad_documents(spark, tmp_path):
    # The insult, spam and benchmark question are synthetic.
    rng = random.Random(0)
    clean_texts = [" ".join(generate_sentences(rng, 20)) for _ in range(260)]
    question, (clean_texts, base_texts) = " ".join(generate_words(rng, 30)), (
        clean_texts[:200],
        clean_texts[200:],
    )
    toxic_texts = [f"{text} You grobnik!" for text in base_texts[:50]]
    spam_texts = [" | ".join(generate_words(rng, 80)) for _ in range(50)]
    duplicates = [
        clean_texts[0],
        clean_texts[1].replace(" ", "\t"),
        f"{clean_texts[2]} Ka.",
    ]
    corpus = [
        *clean_texts,
        *toxic_texts,
        *spam_texts,
        *duplicates,
        f"{base_texts[50]} {question}",
    ]
    rows = [
        (doc_id, text, "en", f"site{doc_id % 3}", len(text))
        for doc_id, text in enumerate(corpus)
    ]
    rows += [rows[3], *((None, text, None, None, None) for text in EDGE_CASE_TEXTS)]
    labels = [
        (doc_id, int(text not in spam_texts), int(text in toxic_texts))
        for doc_id, text in enumerate(corpus)
    ]
    tables = {
        "documents": create_df(
            spark,
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": create_df(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": create_df(spark, [(0, question)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path)).dropna()
    reference = brute_force.load_tiktoken_encoding(
        tokenizer_path(queries.MULTILINGUAL_RANKS_FILE)
    )
    assert collect_by_key(encoded_df, "doc_id", "ids") == dict(
        enumerate(map(reference.encode_ordinary, clean_texts))
    )
