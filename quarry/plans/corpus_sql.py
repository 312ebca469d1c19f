"""Reference SQL (DuckDB dialect) for the corpus jobs with their default parameters."""

# Tokens: maximal runs of Unicode letters and digits, each lower-cased.
_TOKENS = r"""
toks AS (
  SELECT line_id, (generate_subscripts(t, 1) - 1)::INTEGER AS position, unnest(t) AS token
  FROM (SELECT line_id,
               list_transform(regexp_extract_all(value, '[\p{L}\p{N}]+'), lambda x: lower(x)) AS t
        FROM text_lines WHERE value IS NOT NULL)
)"""

LINE_TOKENS = f"WITH {_TOKENS} SELECT line_id, position, token FROM toks"

PHRASE_LINE_COUNTS = """
SELECT 'data' AS phrase, count_if(contains(value, 'data'))::BIGINT AS lines FROM text_lines
UNION ALL SELECT 'more', count_if(contains(value, 'more'))::BIGINT FROM text_lines
UNION ALL SELECT 'the', count_if(contains(value, 'the'))::BIGINT FROM text_lines
"""

CORPUS_STATS = f"""
WITH {_TOKENS}
SELECT count(*)::BIGINT AS tokens, count(DISTINCT token)::BIGINT AS distinct_tokens FROM toks
"""

WORD_FREQUENCIES = f"""
WITH {_TOKENS},
c AS (SELECT token, count(*)::BIGINT AS count FROM toks GROUP BY token)
SELECT token, count, row_number() OVER (ORDER BY count DESC, token)::BIGINT AS rank,
       ln(row_number() OVER (ORDER BY count DESC, token)) AS log_rank, ln(count) AS log_count
FROM c
"""

_VECTORS = f"""
{_TOKENS},
c AS (SELECT token, count(*) AS n FROM toks GROUP BY token),
tr AS (SELECT token, row_number() OVER (ORDER BY n DESC, token) AS r FROM c),
er AS (SELECT embedding, row_number() OVER (ORDER BY vec_id) AS r FROM embeddings),
vecs AS (SELECT tr.token AS word, CAST(er.embedding AS DOUBLE[]) AS vector
         FROM tr JOIN er USING (r) WHERE er.embedding IS NOT NULL)"""


def _cos(a: str, b: str) -> str:
    return (f"CASE WHEN list_dot_product({a}, {a}) = 0 OR list_dot_product({b}, {b}) = 0 THEN 0.0 "
            f"ELSE list_dot_product({a}, {b}) / (sqrt(list_dot_product({a}, {a})) "
            f"* sqrt(list_dot_product({b}, {b}))) END")


NEAREST_WORDS = f"""
WITH {_VECTORS},
q AS (SELECT word AS query, vector AS qv FROM vecs WHERE word IN ('data', 'the', 'more')),
s AS (SELECT q.query, v.word, {_cos('v.vector', 'q.qv')} AS similarity
      FROM q JOIN vecs v ON v.word <> q.query),
r AS (SELECT *, row_number() OVER (PARTITION BY query ORDER BY similarity DESC, word) AS rank FROM s)
SELECT query, word, similarity, rank::INTEGER AS rank FROM r WHERE rank <= 40
"""

SIMILAR_TOKENS = f"""
WITH {_VECTORS},
q AS (SELECT vector AS qv FROM vecs WHERE word = 'data'),
s AS (SELECT v.word, {_cos('v.vector', 'q.qv')} AS similarity FROM vecs v, q WHERE v.word <> 'data')
SELECT word, similarity FROM s WHERE similarity > 0.4
"""

WORD_ANALOGY = f"""
WITH {_VECTORS},
t AS (SELECT list_transform(list_zip(a.vector, b.vector, c.vector), lambda x: x[1] - x[2] + x[3]) AS tv
      FROM vecs a, vecs b, vecs c WHERE a.word = 'data' AND b.word = 'the' AND c.word = 'more'),
s AS (SELECT v.word, {_cos('v.vector', 't.tv')} AS similarity FROM vecs v, t
      WHERE regexp_full_match(v.word, '[a-z]+') AND v.word NOT IN ('data', 'the', 'more')),
r AS (SELECT *, row_number() OVER (ORDER BY similarity DESC, word) AS rank FROM s)
SELECT word, similarity, rank::INTEGER AS rank FROM r WHERE rank <= 5
"""
