"""Corpus preprocessing for language model training: filter, deduplicate, score and tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise:

- null text is treated as empty, and text is never truncated;
- each input row produces one output row, so null ids and duplicate rows pass through;
- other columns are ignored, regardless of their names;
- empty input produces an empty result.

Nothing else in the library depends on this package.
"""
