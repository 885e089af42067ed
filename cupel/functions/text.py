"""Column expressions for free text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[\p{L}']+"


def has_text(text: Column) -> Column:
    """Return true if ``text`` has a non-space character. Tabs and line breaks count as text."""
    return text.isNotNull() & (F.trim(text) != "")


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Tokenize ``text`` into lowercase words (runs of letters and ASCII apostrophes), in order."""
    regex = F.lit(pattern)
    lowered_per_word = F.transform(
        F.regexp_extract_all(text, regex, 0), lambda word: F.lower(word)
    )
    # Lowercasing the whole text is faster and equivalent except for two letters: U+0130 gains a
    # combining mark, which would split its word, and U+03A3 (sigma) depends on what follows it.
    has_special_casing = F.contains(text, F.lit("İ")) | F.contains(text, F.lit("Σ"))
    return F.when(has_special_casing, lowered_per_word).otherwise(
        F.regexp_extract_all(F.lower(text), regex, 0)
    )


def to_ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def replace_line_breaks(text: Column) -> Column:
    """Replace each carriage return and line feed in ``text`` with a space."""
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def sql_literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
