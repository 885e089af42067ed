"""Predefined jobs over a directory of corpus tables, each with production settings.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding) as Parquet.
Tokenizer files are read from the directory set by the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm import byte_bpe
from cupel.llm.decontamination import find_contamination
from cupel.llm.katz import KatzModel
from cupel.llm.licence_templates import COMMON_NAMES, TEMPLATES
from cupel.llm.licences import scan_licences
from cupel.llm.near_duplicates import group_near_duplicates
from cupel.llm.neighbours import build_index, nearest
from cupel.llm.quality import QualityModel
from cupel.llm.token_counts import count_tokens
from cupel.llm.token_shards import write_token_shards
from cupel.llm.toxicity import ToxicityModel
from cupel.sources.scratch import new_scratch_path

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 2

# Documents are assigned to folds by a hash of their id. Models train on all but the held-out fold.
HELD_OUT_FOLD = 2
LANGUAGE_MODEL_FOLDS = 7
CLASSIFIER_FOLDS = 4

# The documents have no URL, so source is used in place of the host, and language of the path.
SITE_LEVELS = ("source", "lang")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~_is_held_out(CLASSIFIER_FOLDS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on six of seven folds."""
    docs = table(spark, data_dir, "documents")
    is_held_out = _is_held_out(LANGUAGE_MODEL_FOLDS)
    model = KatzModel.fit(
        docs.filter(~is_held_out), new_scratch_path(spark, "model"), order=3
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, training on three of four folds."""
    docs = table(spark, data_dir, "documents")
    model = ToxicityModel.fit(docs, load_training_labels(spark, data_dir))
    return model.score(docs).select(
        "doc_id",
        _is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        F.col("toxic").cast("int").alias("predicted"),
        F.array_join("sentences.text", "\n").alias("offending_sentences"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, from its text and its source's prior."""
    docs = table(spark, data_dir, "documents")
    model = QualityModel.fit(docs, load_training_labels(spark, data_dir))
    return model.score(docs, SITE_LEVELS).select(
        "doc_id",
        _is_held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        F.col("accepted").alias("kept"),
        "text_score",
        "prior",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a Jaccard threshold of 0.8 on word bigrams."""
    groups_df = group_near_duplicates(
        table(spark, data_dir, "documents"), shingle_words=2
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return groups_df.select(
        "doc_id", "n_shingles", "component_id", is_canonical.alias("kept")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_tokens(
        table(spark, data_dir, "documents"),
        get_tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors_df = table(spark, data_dir, "embeddings")
    return nearest(
        build_index(vectors_df), vectors_df.filter(F.col("vec_id") % 50 == 0), k=5
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, and a digest of the matched item ids."""
    docs = table(spark, data_dir, "documents")
    benchmark_df = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _hash_array("item_ids").alias("items_sha256"),
        "contaminated",
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, and read back each document's offset and checksum."""
    docs = table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    shards = write_token_shards(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return shards.documents().select("doc_id", "start", "n_tokens", checksum)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the bytes they decode to."""
    docs = table(spark, data_dir, "documents")
    return byte_bpe.encode(
        docs, get_tokenizer_path(MULTILINGUAL_RANKS_FILE), with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _hash_array("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and, separately, where it names the three most common."""
    common_template_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    name_matches = F.filter(
        "matches", lambda match: match.template.isin(common_template_ids)
    )
    return scan_licences(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches.start).cast("long").alias("first_word"),
        F.array_max(name_matches.start).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(name_matches.label)), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _is_held_out(num_folds: int) -> Column:
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    return fold.eqNullSafe(HELD_OUT_FOLD)


def _hash_array(col_name: str) -> Column:
    return F.sha2(F.array_join(F.col(col_name).cast("array<string>"), ","), 256)
