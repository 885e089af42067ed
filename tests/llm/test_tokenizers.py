"""Test token counts and byte-pair encoding against the reference tokenizer libraries."""

import base64
import random
from itertools import product
from pathlib import Path
from unittest.mock import patch

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cupel.llm.byte_bpe import ByteBpeCodec, decode, encode
from cupel.llm.chunks import GPT2_PATTERN
from cupel.llm.json_tokenizer import JsonTokenizer
from cupel.llm.token_counts import count_tokens
from tests.llm.brute_force import load_tiktoken_encoding
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_texts,
    tokenizer_path,
)
from tests.support.plans import get_query_plan
from tests.support.rows import bag, create_df, collect_by_key

TEXTS = EDGE_CASE_TEXTS + generate_random_texts(2_000)
RANKS = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def encode_texts(texts):
    return [(text or "").encode() for text in texts]


def test_token_counts_match_sentencepiece(spark):
    reference = SentencePieceProcessor(model_file=tokenizer_path(PIECES))
    rng = random.Random(0)
    texts = TEXTS + [
        reference.decode(rng.choices(range(259, 32_000), k=30)) for _ in range(500)
    ]
    counts_df = count_tokens(documents(spark, texts), tokenizer_path(PIECES))
    assert collect_by_key(counts_df, "doc_id", "n_bytes", "n_tokens") == {
        doc_id: (len(text), len(reference.encode(text)))
        for doc_id, text in enumerate(encode_texts(texts))
    }


def test_token_ids_match_tiktoken_and_round_trip(spark):
    path = tokenizer_path(RANKS)
    reference = load_tiktoken_encoding(path)
    encoded_df = encode(documents(spark, TEXTS), path, with_decoded=True)
    assert collect_by_key(encoded_df, "doc_id", "ids", "decoded") == {
        doc_id: (reference.encode_ordinary(text.decode()), text)
        for doc_id, text in enumerate(encode_texts(TEXTS))
    }
    assert collect_by_key(decode(encoded_df, path), "doc_id", "decoded") == dict(
        enumerate(encode_texts(TEXTS))
    )


@pytest.mark.parametrize("seed", range(8))
def test_encoding_matches_tiktoken_when_merges_enable_lower_rank_merges(tmp_path, seed):
    rng = random.Random(seed)
    candidate_tokens = [
        "".join(letters).encode()
        for size in range(2, 6)
        for letters in product("ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(candidate_tokens, 40)
    path = tmp_path / "shuffled.tiktoken"
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    texts = ["".join(rng.choices("aaabb ", k=rng.randint(0, 60))) for _ in range(300)]
    pattern = r"[ab]+| " if seed % 2 else GPT2_PATTERN
    ids = ByteBpeCodec(path.read_bytes()).encode(encode_texts(texts), pattern)
    assert ids.to_pylist() == list(
        map(load_tiktoken_encoding(path, pattern).encode_ordinary, texts)
    )


def test_very_long_word_needs_few_merge_rank_lookups():
    path = tokenizer_path(RANKS)
    text = "ab" * 50_000 + "日本語" * 10_000 + "e" * 50_000
    codec = ByteBpeCodec(Path(path).read_bytes())
    with patch.object(codec, "merge_ranks", wraps=codec.merge_ranks) as merge_ranks_spy:
        (ids,) = codec.encode([text.encode()]).to_pylist()
    assert ids == load_tiktoken_encoding(path).encode_ordinary(text)
    assert merge_ranks_spy.call_count < 100


def test_out_of_vocabulary_ids_decode_to_null(spark):
    ids_df = create_df(
        spark,
        list(enumerate([[], None, [None], [-1], [64, 10**6], [64]])),
        "doc_id long, ids array<int>",
    )
    decoded = collect_by_key(decode(ids_df, tokenizer_path(RANKS)), "doc_id", "decoded")
    assert decoded == dict(enumerate([b"", None, None, None, None, b"a"]))


@pytest.mark.parametrize(
    ("operator", "name"), [(count_tokens, PIECES), (encode, RANKS)]
)
def test_returns_one_row_per_input_row_without_shuffle(spark, operator, name):
    result_df = operator(
        documents(spark, [None, None, ""], [1, 1, None]), tokenizer_path(name)
    )
    assert bag(result_df, "doc_id") == {(1,): 2, (None,): 1}
    assert "Exchange" not in get_query_plan(result_df)
    assert operator(documents(spark, []), tokenizer_path(name)).isEmpty()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_encoding(name):
    path = tokenizer_path(name)
    reference = Tokenizer.from_file(path)
    tokenizer = JsonTokenizer(Path(path).read_text("utf-8"))
    for texts in (TEXTS[:2], TEXTS[:900], TEXTS[600:], TEXTS[:9]):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert tokenizer.encode(encode_texts(texts)).to_pylist() == expected
