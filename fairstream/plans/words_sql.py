"""DuckDB reference SQL for the exact ``words`` queries."""

from fairstream.plans.inputs_sql import WORDS

DOCUMENT_COUNT = "SELECT count(line) AS n_docs FROM text_lines"

TERM_COUNTS_PER_DOC = (
    f"WITH {WORDS} SELECT line_id, word, count(*) AS freq FROM words GROUP BY ALL"
)

WORD_COUNT = f"WITH {WORDS} SELECT word, count(*) AS freq FROM words GROUP BY word"
WORD_COUNT_SALTED = WORD_COUNT
WORD_COUNT_PARTITIONED = WORD_COUNT

VOCABULARY_SIZE = (
    f"WITH {WORDS} SELECT count(DISTINCT word) AS n_distinct_words FROM words"
)

AVG_WORD_LENGTH = f"""
WITH {WORDS} SELECT avg(length(word)) AS avg_word_length FROM (SELECT DISTINCT word FROM words)
"""

TOP_WORDS_PER_FILE = f"""
WITH {WORDS}, counts AS (SELECT file_name, word, count(*) AS freq FROM words GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY file_name ORDER BY freq DESC))::INT AS place,
    freq / sum(freq) OVER (PARTITION BY file_name) AS word_share
FROM counts QUALIFY place <= 10
"""

WORD_STATS_BY_LANGUAGE = """
WITH lines AS (SELECT lang, unnest(string_split(text, chr(10))) AS line FROM documents),
words AS (SELECT lang, unnest(string_split(line, ' ')) AS word FROM lines),
counts AS (SELECT lang, word, count(*) AS freq FROM words GROUP BY ALL),
sizes AS (SELECT lang, count(*) AS n_docs FROM lines GROUP BY lang)
SELECT s.lang, n_docs, sum(freq)::BIGINT AS n_words, count(*) AS n_distinct_words,
    avg(length(word)) AS avg_word_length
FROM sizes s JOIN counts c ON s.lang IS NOT DISTINCT FROM c.lang
GROUP BY ALL
"""
