"""Turn raw documents into training token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the previous stage's output and the corpus table directory, which holds the labels
and the benchmark. Each result is written to shared storage and read back, so losing an executor
recomputes at most part of one stage. The filters pass all columns through unchanged and treat null
text as empty. Deduplication keeps one copy of each duplicate row.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.llm.byte_bpe import encode
from cupel.llm.decontamination import drop_contaminated
from cupel.llm.near_duplicates import drop_near_duplicates
from cupel.llm.quality import QualityModel
from cupel.llm.queries import (
    MULTILINGUAL_RANKS_FILE,
    SITE_LEVELS,
    table,
    get_tokenizer_path,
    load_training_labels,
)
from cupel.llm.toxicity import ToxicityModel
from cupel.settings import session_builder
from cupel.sources.scratch import Workspace, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags."""
    return ToxicityModel.fit(docs, load_training_labels(spark, sf_dir)).drop_toxic(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality based on their text and source."""
    return QualityModel.fit(docs, load_training_labels(spark, sf_dir)).drop_rejected(
        docs, SITE_LEVELS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8, 5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and the SHA-256 of the decoded bytes."""
    return encode(
        docs, get_tokenizer_path(MULTILINGUAL_RANKS_FILE), with_decoded=True
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table, storing at most two copies of the corpus."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in filter_stages:
            previous_docs, docs = docs, workspace.store(stage(spark, docs, sf_dir))
            workspace.release(previous_docs)
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = ArgumentParser(
        description="Filter a corpus and write its token ids as Parquet."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args()
    run(session_builder("corpus").getOrCreate(), options.tables).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
