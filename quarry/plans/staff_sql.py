"""Reference SQL (DuckDB dialect) for the staff roster jobs with their default parameters."""


def _current(where: str = "TRUE") -> str:
    """Current staff (winning row per employee) among the change rows matching ``where``."""
    return f"""(
  SELECT employee_id, first_name, last_name, office_id,
         list_sort(list_distinct(coalesce(phone_numbers, []))) AS phones, supervisor_name,
         updated_at AT TIME ZONE 'UTC' AS updated_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY employee_id
          ORDER BY updated_at DESC, office_id DESC NULLS LAST, supervisor_name DESC NULLS LAST,
                   phone_numbers DESC NULLS LAST, first_name DESC NULLS LAST,
                   last_name DESC NULLS LAST) AS rn
        FROM staff WHERE {where})
  WHERE rn = 1)"""


CURRENT = _current()

STAFF_KEYED_LOAD = f"SELECT * FROM {CURRENT}"

STAFF_LOOKUP_BY_OFFICE = f"""
SELECT office_id, employee_id, first_name, last_name FROM {CURRENT}
WHERE office_id IN ('VMV', 'NWD') ORDER BY office_id, employee_id
"""

STAFF_WITH_OFFICES = f"""
SELECT c.employee_id, c.first_name, c.last_name, c.office_id, a.airport_name, a.city
FROM {CURRENT} c LEFT JOIN airports a ON a.airport_code = c.office_id
"""

ROSTER_INTEGRITY_REPORT = f"""
WITH c AS {CURRENT}
SELECT (SELECT count(*) FROM c)::BIGINT AS staff,
       (SELECT count(*) FROM c WHERE office_id IS NULL
          OR office_id NOT IN (SELECT airport_code FROM airports))::BIGINT AS orphan_staff,
       (SELECT count(*) FROM airports)::BIGINT AS offices,
       (SELECT count(*) FROM airports WHERE airport_code NOT IN
          (SELECT office_id FROM c WHERE office_id IS NOT NULL))::BIGINT AS unused_offices
"""

STAFF_PER_OFFICE = f"""
SELECT a.airport_code, a.airport_name, count(*)::BIGINT AS staff
FROM {CURRENT} c JOIN airports a ON a.airport_code = c.office_id
GROUP BY ALL
"""

STAFF_PER_OFFICE_ALL = f"""
SELECT a.airport_code, a.airport_name, count(c.employee_id)::BIGINT AS staff
FROM airports a LEFT JOIN {CURRENT} c ON a.airport_code = c.office_id
GROUP BY ALL
"""

STAFF_OFFICES_FULL_OUTER = f"""
WITH c AS {CURRENT}
SELECT a.airport_code, a.airport_code AS office_id, a.airport_name,
       (SELECT count(*) FROM c WHERE c.office_id = a.airport_code)::BIGINT AS staff
FROM airports a
UNION ALL
SELECT NULL, office_id, NULL, count(*)::BIGINT FROM c
WHERE office_id IS NULL OR office_id NOT IN (SELECT airport_code FROM airports)
GROUP BY office_id
"""

STAFF_MERGE_UPSERT = f"""
WITH t AS {_current("updated_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'")},
s AS {_current("updated_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00'")}
SELECT employee_id, office_id, supervisor_name, updated_at, true AS changed FROM s
UNION ALL
SELECT employee_id, office_id, supervisor_name, updated_at, false FROM t
WHERE employee_id NOT IN (SELECT employee_id FROM s)
"""

_V0 = _current("updated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'")
_SRC = _current("updated_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'")

_ROSTER = f"""
v0 AS {_V0},
v1 AS (SELECT * REPLACE (upper(trim(office_id)) AS office_id) FROM v0),
src AS (SELECT * REPLACE (upper(trim(office_id)) AS office_id) FROM {_SRC}),
v2 AS (SELECT * FROM src UNION ALL
       SELECT * FROM v1 WHERE employee_id NOT IN (SELECT employee_id FROM src)),
v3 AS (SELECT * FROM v2 WHERE office_id IN (SELECT airport_code FROM airports))"""

ROSTER_VERSIONS = f"""
WITH {_ROSTER}
SELECT 0::BIGINT AS version, 'CREATE' AS operation, (SELECT count(*) FROM v0)::BIGINT AS rows
UNION ALL SELECT 1, 'UPDATE', (SELECT count(*) FROM v1)
UNION ALL SELECT 2, 'MERGE', (SELECT count(*) FROM v2)
UNION ALL SELECT 3, 'DELETE', (SELECT count(*) FROM v3)
"""

ROSTER_AS_OF_VERSION = f"""
WITH {_ROSTER}
SELECT employee_id, office_id, first_name, last_name, updated_at FROM v2
"""

STAFF_OFFICE_HISTORY = """
WITH versions AS (
  SELECT employee_id, updated_at AT TIME ZONE 'UTC' AS updated_at, max(office_id) AS office_id
  FROM staff GROUP BY 1, 2),
marked AS (
  SELECT *, row_number() OVER w = 1 OR office_id IS DISTINCT FROM lag(office_id) OVER w AS starts
  FROM versions WINDOW w AS (PARTITION BY employee_id ORDER BY updated_at)),
stays AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY employee_id ORDER BY updated_at) AS stay FROM marked),
periods AS (
  SELECT employee_id, any_value(office_id) AS office_id, min(updated_at) AS valid_from,
         count(*)::BIGINT AS versions
  FROM stays GROUP BY employee_id, stay)
SELECT employee_id, office_id, valid_from,
       lead(valid_from) OVER (PARTITION BY employee_id ORDER BY valid_from) AS valid_to, versions
FROM periods
"""
