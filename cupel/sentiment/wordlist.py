"""Lexicon-based sentiment scoring from lists of positive, negative and negating words.

A positive word scores +1 and a negative word -1, inverted if either of the two preceding words is
a negator. The sign of the total determines the label. This heuristic misses sarcasm and typos.

A word list is a DataFrame with the columns ``word`` (lower case, unique) and ``kind``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cupel.functions.columns import column
from cupel.functions.hashing import fingerprint
from cupel.functions.text import has_text, sql_literal, words
from cupel.operators.joins import lookup
from cupel.sentiment.scorer import Scorer
from cupel.sources.scratch import materialize
from cupel.transactions import REVIEW_COL, SENTIMENT_COL

SCORE_COL = "sentiment_score"

# Maximum size of a word list that is inlined into the query plan as hash sets.
MAX_INLINE_WORDS = 20_000

WORD_KINDS = ("positive", "negative", "negator")
WordsByKind = Mapping[str, Sequence[str]]

# A starter list for English product reviews.
ENGLISH_WORDS = {
    "positive": (
        "amazing best brilliant comfortable delighted durable excellent fantastic flawless good "
        "great handy happy love loved lovely nice perfect pleased recommend reliable sturdy superb "
        "useful wonderful"
    ),
    "negative": (
        "awful bad broke broken defective disappointed disappointing faulty flimsy frayed hate "
        "horrible junk leaked noisy poor problems refund regret snapped terrible unusable useless "
        "waste wobbly worst"
    ),
    "negator": "barely can't didn't doesn't don't hardly isn't never no not wasn't without won't",
}


def english_word_list(spark: SparkSession) -> DataFrame:
    """Return ``ENGLISH_WORDS`` as a word list DataFrame."""
    kind_by_word = {
        word: kind
        for kind, kind_words in ENGLISH_WORDS.items()
        for word in kind_words.split()
    }
    return spark.createDataFrame(
        pa.table({"word": list(kind_by_word), "kind": list(kind_by_word.values())})
    )


def word_list_scorer(
    word_list_df: DataFrame, name: str = "word_list", by_join: bool = False
) -> Scorer:
    """Build a scorer that labels text ``positive``, ``negative`` or ``neutral``.

    By default the list is inlined into one lazy expression, which also supports streaming. A list
    longer than ``MAX_INLINE_WORDS`` raises ``ValueError``; ``by_join`` supports any size, but runs
    batch jobs that shuffle.
    """
    add_score = _build_score_function(word_list_df, by_join)

    def apply(rows: DataFrame, text: Column, label: str) -> DataFrame:
        return add_score(rows, text, label).withColumn(
            label, _score_to_label(F.col(label))
        )

    return Scorer(name, apply, repeatable=True)


def with_scores(
    rows: DataFrame,
    word_list_df: DataFrame,
    text: str = REVIEW_COL,
    by_join: bool = False,
) -> DataFrame:
    """Label reviews with a word list, like ``with_sentiment``, and also add the numeric score."""
    if text not in rows.columns:
        return rows
    review = F.when(has_text(column(text)), column(text))
    scored_df = _build_score_function(word_list_df, by_join)(rows, review, SCORE_COL)
    return scored_df.withColumn(SENTIMENT_COL, _score_to_label(F.col(SCORE_COL)))


def _build_score_function(
    word_list_df: DataFrame, by_join: bool
) -> Callable[..., DataFrame]:
    valid_words_df = (
        word_list_df.filter(F.col("kind").isin(*WORD_KINDS))
        .select("word", "kind")
        .dropna()
    )
    if by_join:
        return partial(_score_by_join, valid_words_df)
    entries = valid_words_df.take(MAX_INLINE_WORDS + 1)
    if len(entries) > MAX_INLINE_WORDS:
        raise ValueError(
            f"a list of more than {MAX_INLINE_WORDS:,} words needs by_join=True"
        )
    by_kind = {
        kind: [entry.word for entry in entries if entry.kind == kind]
        for kind in WORD_KINDS
    }
    return partial(_score_inline, by_kind)


def _score_inline(
    by_kind: WordsByKind, rows: DataFrame, text: Column, score: str
) -> DataFrame:
    tokenized_df = rows.withColumn("_words", words(text))
    return tokenized_df.withColumn(score, _build_score_expr("_words", by_kind)).drop(
        "_words"
    )


def _score_by_join(
    listed: DataFrame, rows: DataFrame, text: Column, score: str
) -> DataFrame:
    keyed_df = rows.withColumn("_text", text).withColumn(
        "_text_key", fingerprint(["_text"])
    )
    tokens_df = materialize(
        keyed_df.select("_text_key", "_text")
        .dropna()
        .distinct()
        .select(
            "_text_key",
            F.posexplode_outer(words(F.col("_text"))).alias("position", "word"),
        ),
        "words",
    )
    # Each group holds the tokens of one text, so collect_list is bounded by the source row's size.
    scores_df = (
        lookup(tokens_df, listed, ["word"], "left")
        .groupBy("_text_key")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "kind")))["kind"].alias(
                "kinds"
            )
        )
        .select(
            "_text_key",
            _build_score_expr("kinds", {kind: [kind] for kind in WORD_KINDS}).alias(
                "_score"
            ),
        )
    )
    scored_df = lookup(
        keyed_df.drop("_text"), materialize(scores_df, "scores"), ["_text_key"], "left"
    )
    return scored_df.withColumn(score, F.col("_score")).drop("_text_key", "_score")


def _build_score_expr(array_col: str, by_kind: WordsByKind) -> Column:
    """Aggregate an array of words into a score; ``reach`` is how many more words a negator affects.

    Built as a SQL string because the Column API would cost one JVM call per word in the list.
    """

    def matches_kind(*kinds: str) -> str:
        literals = [sql_literal(word) for kind in kinds for word in by_kind[kind]]
        return f"word IN ({', '.join(literals)})" if literals else "false"

    polarity = f"CASE WHEN {matches_kind('positive')} THEN 1 WHEN {matches_kind('negative')} THEN -1 ELSE 0 END"
    next_state = f"""named_struct(
        'score', state.score + {polarity} * if(state.reach > 0, -1, 1),
        'reach', if({matches_kind("negator")}, 2, state.reach - 1)
    )"""
    # Fast path: most words leave the state unchanged and cost a single lookup.
    merge_fn = f"(state, word) -> if(state.reach > 0 OR {matches_kind(*WORD_KINDS)}, {next_state}, state)"
    return F.expr(
        f"aggregate({array_col}, named_struct('score', 0, 'reach', 0), {merge_fn}).score"
    )


def _score_to_label(score: Column) -> Column:
    # Indexing references the score once; chained comparisons could re-evaluate it in each branch.
    return F.get(
        F.lit(["negative", "neutral", "positive"]), F.signum(score).cast("int") + 1
    )
