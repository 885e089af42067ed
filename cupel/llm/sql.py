"""Brute-force DuckDB reference implementations of two of the corpus queries."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

# One row per word position in each document, holding that word and up to twelve following words.
_WORD_POSITIONS_CTE = f"""
    docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    places AS (
        SELECT doc_id, place, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS ahead
        FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM docs)
    )
"""

BENCHMARK_OVERLAP_SQL = f"""
    WITH {_WORD_POSITIONS_CTE},
    items AS (SELECT item_id, {_WORDS_SQL} AS words, least(len(words), 13) AS size FROM benchmark),
    windows AS (
        SELECT item_id::VARCHAR AS item_id, unnest(list_transform(
            range(len(words) - size + 1), lambda skipped: words[skipped + 1 : skipped + size]
        )) AS passage
        FROM items WHERE size > 0
    ),
    passages AS (
        SELECT doc_id, place, ahead[1 : size] AS passage
        FROM places JOIN (SELECT DISTINCT size FROM items) ON size BETWEEN 1 AND len(ahead)
    ),
    hits AS (
        SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
        FROM passages JOIN windows USING (passage)
    )
    SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY 1, 2
"""

LICENCE_NAMES_SQL = f"""
    WITH {_WORD_POSITIONS_CTE},
    named AS (
        SELECT doc_id, place,
               CASE WHEN ahead[1 : 2] = ['mit', 'license'] THEN 'mit'
                    WHEN ahead[1 : 2] = ['apache', 'license'] THEN 'apache'
                    WHEN ahead[1 : 3] = ['general', 'public', 'license'] THEN 'gpl' END AS licence
        FROM places WHERE licence IS NOT NULL
    )
    SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word,
           max(place) AS last_word,
           coalesce(string_agg(DISTINCT licence, ',' ORDER BY licence), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN named USING (doc_id)
    GROUP BY 1, 2
"""
