"""Small synthetic corpora for the tests."""

import os
import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.rows import create_df

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\t\n\r\v\f",
        "a",
        "A",
        "one two",
        "One  TWO\n",
        "\0",
        "a\0b \x1c c",
    ),
    *("  two  spaces,   three\n\n\nlines \n x ", "nbsp     é   x　 \x85\ny"),
    *(
        "İstanbul ÉCOLE école K Σ",
        "日本語のテキスト、句読点。 😀👩‍👩‍👧 𝒳 \U0010fffd",
        "▁ ▁▁a▁",
    ),
    *(
        "it's I'LL we'd 's ''s",
        "1234567 3.14 1,000",
        "<s> </s> <unk> <0x41>",
        "a  <|endoftext|> b",
    ),
    *(
        "a" * 1_001,
        " " * 500,
        "." * 333 + "-" * 300 + "ab" * 200,
        "word " * 20_000 + "end",
    ),
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    *(
        "score",
        "label",
        "count",
        "node",
        "key",
        "row",
        "text_hash",
        "document",
        "ids",
        "shard",
    ),
    *(
        "n_tokens",
        "sizes",
        "found",
        "verdict",
        "margin",
        "prior",
        "level_0",
        "set",
        "odd.name",
    ),
)


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Build a DataFrame of texts with extra columns that must be ignored. IDs default to 0..n-1."""
    df = create_df(
        spark, list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def generate_words(
    rng: random.Random, count: int, vocab_size: int = 5_000
) -> list[str]:
    """Generate synthetic words with a Zipf-like distribution that favours low word IDs."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(count))
    return [
        "".join("bakemilonu"[int(digit)] for digit in str(word_id)) + "a"
        for word_id in word_ids
    ]


def generate_sentences(rng: random.Random, count: int) -> list[str]:
    return [
        " ".join(generate_words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(count)
    ]


def tokenize_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))


def tokenize_alphanumeric(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text))


def generate_random_texts(count: int) -> list[str]:
    """Generate random texts from fragments that commonly break tokenizers."""
    fragments = [
        *" " * 6,
        *"\n\t  .-=!'0aeéß日😀▁",
        "the",
        "ing",
        "'s",
        "...",
        "ха",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(count)]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def _ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
