"""Test wavelet matrices against plain arrays, and token shards against the source token stream."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from cupel.llm.token_shards import TokenShards, write_token_shards
from cupel.llm.wavelet import WaveletMatrix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_texts,
    tokenizer_path,
)
from tests.support.faults import inject_transient_failure
from tests.support.rows import bag, collect_by_key

TEXTS = EDGE_CASE_TEXTS + generate_random_texts(300)
TOKENIZER, END = "byte_bpe_50k.json", 2


@pytest.fixture(scope="module")
def encoded():
    reference = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return [
        [*reference.encode(text or "", add_special_tokens=False).ids, END]
        for text in TEXTS
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    docs_df = documents(spark, TEXTS[::-1], list(reversed(range(len(TEXTS))))).select(
        "doc_id", "text"
    )
    write_token_shards(
        inject_transient_failure(docs_df),
        path,
        tokenizer_path(TOKENIZER),
        END,
        shard_bytes=8_000,
    )
    return path


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5_000])
@pytest.mark.parametrize("limit", [1, 5, 256, 70_000])
def test_wavelet_matrix_queries_match_source_array(size, limit):
    values = np.random.default_rng(size).integers(0, limit, size)
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in {-1, 0, limit, 2**20, *values[:5].tolist()}:
        positions = np.flatnonzero(values == value).tolist()
        assert (matrix.count(value), matrix.occurrences(value).tolist()) == (
            len(positions),
            positions,
        )


def test_documents_round_trip_in_doc_id_order(spark, folder, encoded):
    starts = np.cumsum([0, *map(len, encoded)])
    assert collect_by_key(
        TokenShards(spark, folder).documents(), "doc_id", "start", "n_tokens", "ids"
    ) == {
        doc_id: (starts[doc_id], len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, ids in enumerate(encoded)
    }
    shard_files = list(Path(folder, "shards").glob("*.zstd.parquet"))
    assert len(shard_files) == spark.read.parquet(f"{folder}/starts").count() > 3


def test_counts_occurrences_and_range_reads_match_token_stream(spark, folder, encoded):
    shards = TokenShards(spark, folder)
    stream = [
        (token, doc_id, offset)
        for doc_id, ids in enumerate(encoded)
        for offset, token in enumerate(ids)
    ]
    tokens = [token for token, _, _ in stream]
    query_tokens = [END, 220, 50_256, 60_000]
    assert collect_by_key(shards.counts(query_tokens), "token_id", "count") == {
        token: tokens.count(token) for token in query_tokens
    }
    assert collect_by_key(shards.occurrences(220), "position", "doc_id", "offset") == {
        position: tuple(location)
        for position, (token, *location) in enumerate(stream)
        if token == 220
    }
    assert collect_by_key(
        shards.tokens(9, len(tokens) - 9), "position", "token_id"
    ) == dict(enumerate(tokens[9:-9], 9))
    assert shards.tokens(len(tokens), len(tokens) + 5).isEmpty()


def test_null_ids_sort_first_and_duplicate_rows_are_preserved(spark, tmp_path):
    docs_df = documents(spark, ["a", "a", None], [5, 5, None])
    shards = write_token_shards(
        docs_df, str(tmp_path / "odd"), tokenizer_path(TOKENIZER), END
    )
    assert set(bag(shards.documents().drop("ids"))) == {
        (None, 0, 1),
        (5, 1, 2),
        (5, 3, 2),
    }
    empty_shards = write_token_shards(
        docs_df.limit(0), str(tmp_path / "none"), tokenizer_path(TOKENIZER), END
    )
    assert empty_shards.documents().isEmpty()
