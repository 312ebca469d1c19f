"""Reference SQL (DuckDB dialect) for the word-count stream jobs (one micro-batch over all
lines)."""

# Words: maximal runs of non-whitespace characters, kept exactly.
_WORDS = r"""
words AS (
  SELECT line_id, received_at, unnest(regexp_split_to_array(value, '\s+')) AS word
  FROM text_lines WHERE value IS NOT NULL
)"""

SOCKET_WORD_COUNTS = f"""
WITH {_WORDS}
SELECT word, count(*)::BIGINT AS count FROM words WHERE word <> '' GROUP BY word
"""

WORD_COUNT_UPDATES_TO_TOPIC = SOCKET_WORD_COUNTS

WORD_COUNTS_TOPIC_TO_DATABASE = SOCKET_WORD_COUNTS

WINDOWED_WORD_COUNTS = f"""
WITH {_WORDS},
b AS (SELECT to_timestamp(floor(epoch(received_at) / 300) * 300) AT TIME ZONE 'UTC' AS window_start,
             word FROM words WHERE word <> '')
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, word, count(*)::BIGINT AS count
FROM b GROUP BY window_start, word
"""
