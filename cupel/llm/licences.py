"""Licence detection with a positional index of rare words, using only built-in Spark functions.

Each template is a list of postings: a word, its position, and its share of the template's IDF.

1. A file's words are looked up in an index of the templates' highest-IDF words. Enough words are
   indexed per template that every match contains one, and each hit gives a candidate start.
2. The template's postings are intersected with the file at that relative position. Long templates
   tolerate a few inserted or missing words.
3. An alignment is a match if it covers enough of the IDF and contains its key phrases verbatim.

The index is a literal in the query plan, so a scan is a single pass with no join or shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.functions.columns import let
from cupel.functions.text import to_ascii_lower
from cupel.llm.documents import ensure_parallelism
from cupel.llm.licence_templates import TEMPLATES, LicenceTemplate

# Runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Common English words get zero weight, even if few templates contain them.
STOP_WORDS = frozenset(
    "a all an and any are as at be by can for if in into is it may must not of on one or that the "
    "this to was with you".split()
)

# Number of template words required for each position that a word is allowed to shift.
WORDS_PER_SHIFT = 8

POSTINGS_SCHEMA = "array<struct<position: int, word: string, share: double>>"
INDEX_ENTRY_SCHEMA = f"struct<label: string, shifts: array<int>, postings: {POSTINGS_SCHEMA}, phrases: array<{POSTINGS_SCHEMA}>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, sorted ``labels`` and best ``score`` per row.

    Each match has a 0-based word offset ``start``, a ``template`` index, a ``label``, and a
    ``score`` equal to the fraction of the template's IDF that matched. ``start`` is negative if the
    text begins partway through the template. Texts without matches, including nulls, score 0.
    """
    index = _TemplateIndex(templates, min_score)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    result_col = let(
        F.regexp_extract_all(to_ascii_lower(text), F.lit(WORD_PATTERN), 0),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            index.matches(words).alias("matches"),
        ),
    )
    # Use a generator so the expression runs once per row, even if the caller filters on its output.
    scanned_df = ensure_parallelism(docs.select("doc_id", "text")).select(
        "doc_id", F.inline(F.array(result_col))
    )
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(F.array_distinct("matches.label")),
            "score": F.coalesce(F.array_max("matches.score"), F.lit(0.0)),
        }
    )


class _TemplateIndex:
    """Templates as Spark literals. Alignments are encoded as ``start * count + template_id``."""

    def __init__(self, templates: Sequence[LicenceTemplate], min_score: float):
        if not templates or not 0 < min_score <= 1:
            raise ValueError(
                "expected some templates, and a min_score above 0 and at most 1"
            )
        doc_frequencies = Counter(
            word for template in templates for word in set(_words(template.text))
        )
        idf = {
            word: 0.0 if word in STOP_WORDS else math.log(1 + len(templates) / count)
            for word, count in doc_frequencies.items()
        }
        entries = [_build_index_entry(template, idf) for template in templates]
        inverted_index = defaultdict(list)
        for template_id, entry in enumerate(entries):
            for posting in _select_rarest_postings(entry["postings"], min_score):
                inverted_index[posting["word"]].append(
                    template_id - posting["position"] * len(entries)
                )
        self._count = len(entries)
        self._min_score = min_score
        self._rare_words = list(inverted_index)
        self._entries = F.from_json(
            F.lit(json.dumps(entries)), f"array<{INDEX_ENTRY_SCHEMA}>"
        )
        self._proposals = F.from_json(
            F.lit(json.dumps(inverted_index)), "map<string, array<long>>"
        )

    def matches(self, words: Column) -> Column:
        """Return the verified alignments in ``words``, ordered by template and start."""
        scored = F.transform(
            self._alignments(words), lambda alignment: self._scored(words, alignment)
        )
        verified = F.filter(
            scored,
            lambda match: (match.score >= self._min_score)
            & self._has_phrases(words, match),
        )
        return let(F.sort_array(verified), self._without_echoes)

    def _alignments(self, words: Column) -> Column:
        def get_candidates(word: Column, position: Column) -> Column:
            offset = position.cast("long") * self._count
            alignments = F.transform(
                self._proposals[word], lambda alignment: alignment + offset
            )
            return F.when(word.isin(self._rare_words), alignments)

        return F.array_distinct(
            F.flatten(F.array_compact(F.transform(words, get_candidates)))
        )

    def _scored(self, words: Column, alignment: Column) -> Column:
        template_id = F.pmod(alignment, F.lit(self._count)).cast("int")
        start = ((alignment - template_id) / self._count).cast("int")
        entry = self._entries[template_id]

        def add_if_found(score: Column, posting: Column) -> Column:
            is_found = F.exists(
                entry.shifts,
                lambda shift: _matches_posting(words, start + shift, posting),
            )
            return score + F.when(is_found, posting.share).otherwise(0.0)

        return F.struct(
            template_id.alias("template"),
            start.alias("start"),
            entry.label.alias("label"),
            F.round(F.aggregate(entry.postings, F.lit(0.0), add_if_found), 9).alias(
                "score"
            ),
        )

    def _has_phrases(self, words: Column, match: Column) -> Column:
        entry = self._entries[match.template]

        def contains_phrase(phrase: Column) -> Column:
            return F.exists(
                entry.shifts,
                lambda shift: F.forall(
                    phrase,
                    lambda posting: _matches_posting(
                        words, match.start + shift, posting
                    ),
                ),
            )

        return F.forall(entry.phrases, contains_phrase)

    def _without_echoes(self, matches: Column) -> Column:
        """Deduplicate matches, keeping the first when an edited notice aligns at nearby starts."""

        def is_first(match: Column, index: Column) -> Column:
            previous = F.get(matches, index - 1)
            is_near = match.start - previous.start < F.size(
                self._entries[match.template].shifts
            )
            return ~F.coalesce(
                (previous.template == match.template) & is_near, F.lit(False)
            )

        return F.filter(matches, is_first)


def _matches_posting(words: Column, start: Column, posting: Column) -> Column:
    return F.get(words, start + posting.position).eqNullSafe(posting.word)


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_index_entry(template: LicenceTemplate, idf: dict[str, float]) -> dict:
    words = _words(template.text)
    total_idf = sum(idf[word] for word in words)
    if not total_idf:
        raise ValueError(f"template {template.text!r} has no distinctive word")
    postings = [
        {"position": position, "word": word, "share": idf[word] / total_idf}
        for position, word in enumerate(words)
    ]

    def get_phrase_postings(phrase: str) -> list[dict]:
        phrase_words = _words(phrase)
        for start in range(len(words)):
            if words[start : start + len(phrase_words)] == phrase_words:
                return postings[start : start + len(phrase_words)]
        raise ValueError(f"key phrase {phrase!r} is not part of its template")

    max_shift = len(words) // WORDS_PER_SHIFT
    return {
        "label": template.label,
        "shifts": sorted(range(-max_shift, max_shift + 1), key=abs),
        "postings": [posting for posting in postings if posting["share"]],
        "phrases": [get_phrase_postings(phrase) for phrase in template.key_phrases],
    }


def _select_rarest_postings(postings: list[dict], min_score: float) -> list[dict]:
    """Select the highest-IDF postings until the remaining ones total less than ``min_score``."""
    selected, remaining_score = [], 1.0
    for posting in sorted(
        postings, key=lambda posting: (-posting["share"], -len(posting["word"]))
    ):
        if remaining_score < min_score - 1e-6:
            break
        selected.append(posting)
        remaining_score -= posting["share"]
    return selected
