"""Text metrics that distinguish prose from noise in any language with space-delimited words."""

from __future__ import annotations

import string

import numpy as np

from cupel.llm.arrays import (
    distinct,
    combine_hashes,
    offsets_to_segment_ids,
    sum_segments,
    hash_windows,
)
from cupel.llm.words import WHITE_SPACE, is_any_of, split_words

PUNCTUATION = b".,;:!?'\"()-"

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "punctuation": PUNCTUATION,
    "symbols": string.punctuation.encode().translate(None, PUNCTUATION),
    "line_breaks": b"\n",
    "control_codes": bytes(range(32)).translate(None, WHITE_SPACE),
    "non_ascii": bytes(range(128, 256)),
}

WORD_METRICS = (
    "single_letters",
    "short_words",
    "long_words",
    "words_ending_in_symbols",
    "stutters",
    "repeated_words",
    "repeated_phrases",
    "brevity",
)

TEXT_METRICS = (*BYTE_CLASSES, *WORD_METRICS)

PHRASE_WORDS = 3


def compute_text_metrics(texts: list[bytes]) -> np.ndarray:
    """Return one row of ``TEXT_METRICS`` per text, each a fraction (0-1) of its bytes or words."""
    return np.column_stack([_compute_byte_ratios(texts), _compute_word_ratios(texts)])


def _compute_byte_ratios(texts: list[bytes]) -> np.ndarray:
    class_masks = np.array(
        [is_any_of(bytes(range(256)), members) for members in BYTE_CLASSES.values()]
    )
    counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    return (
        counts
        @ class_masks.T.astype(float)
        / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    )


def _compute_word_ratios(texts: list[bytes]) -> np.ndarray:
    words = split_words(texts, WHITE_SPACE)
    # Mix the text's index into each hash so that duplicates only count within the same text.
    keys = combine_hashes(words.keys, offsets_to_segment_ids(words.bounds))
    is_adjacent_duplicate = np.zeros(len(keys), bool)
    is_adjacent_duplicate[1:] = keys[1:] == keys[:-1]

    def flag_duplicates(hashes: np.ndarray) -> np.ndarray:
        is_duplicate = np.arange(len(keys)) < len(hashes)
        is_duplicate[distinct(hashes)[0]] = False
        return is_duplicate

    flags = (
        words.sizes == 1,
        words.sizes <= 3,
        words.sizes > 15,
        is_any_of(words.data, BYTE_CLASSES["symbols"])[words.starts + words.sizes - 1],
        is_adjacent_duplicate,
        flag_duplicates(keys),
        flag_duplicates(hash_windows(keys, PHRASE_WORDS)),
    )
    counts = [sum_segments(flag, words.bounds) for flag in flags]
    return (
        np.column_stack([*counts, np.ones(len(texts))])
        / np.maximum(words.counts, 1)[:, None]
    )
