"""DuckDB equivalents of the corpus query results that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
item_starts AS (
    SELECT item_id, words, least(13, len(words)) AS size,
        unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS place
    FROM items WHERE len(words) > 0
),
windows AS (
    SELECT item_id, size, array_to_string(words[place:place + size - 1], ' ') AS gram
    FROM item_starts
),
doc_starts AS (
    SELECT doc_id, words, size, unnest(range(1, len(words) - size + 2)) AS place
    FROM docs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + windows.size)) AS word
    FROM doc_starts
    JOIN windows ON gram = array_to_string(words[place:place + doc_starts.size - 1], ' ')
),
totals AS (
    SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
        count(DISTINCT item) AS n_items, string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, n_hit, n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM totals
"""

BASE_LICENSE_MENTIONS = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
starts AS (SELECT doc_id, words, unnest(range(len(words))) AS place FROM docs),
mentions AS (
    SELECT doc_id, place, CASE
        WHEN words[place + 1:place + 4] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
        WHEN words[place + 1:place + 2] = ['apache', 'license'] THEN 'apache'
        WHEN words[place + 1:place + 2] = ['cc', 'by'] THEN 'cc-by'
        WHEN words[place + 1:place + 2] = ['mit', 'license'] THEN 'mit'
    END AS label
    FROM starts
)
SELECT doc_id, len(any_value(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN (SELECT * FROM mentions WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id
"""
