"""Reference SQL (DuckDB dialect) for the lab jobs whose results are fixed by the data."""

LAB_FORMULA_FEATURES = """
WITH s AS (SELECT * FROM lab_samples WHERE color IS NOT NULL),
labels AS (SELECT lab, (row_number() OVER (ORDER BY count(*) DESC, lab) - 1)::DOUBLE AS idx
           FROM s GROUP BY lab),
cats AS (SELECT color, row_number() OVER (ORDER BY count(*) DESC, color) AS r
         FROM s GROUP BY color),
kept AS (SELECT color, r FROM cats WHERE r < (SELECT max(r) FROM cats))
SELECT s.sample_id, l.idx AS label,
       list_concat(
         coalesce((SELECT list(CASE WHEN k.color = s.color THEN 1.0 ELSE 0.0 END ORDER BY k.r)
                   FROM kept k), []::DOUBLE[]),
         [s.value1::DOUBLE, s.value2::DOUBLE]) AS features
FROM s JOIN labels l USING (lab)
"""
