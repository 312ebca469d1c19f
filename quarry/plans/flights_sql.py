"""Reference SQL (DuckDB dialect) for the flight-booking jobs with their default parameters,
over views named after the input tables. Table timestamps are compared in UTC."""

_BOARDED = """
boarded AS (
  SELECT DISTINCT b.ticket_no, b.flight_id FROM boarding_passes b
  WHERE b.ticket_no IN (SELECT ticket_no FROM tickets)
    AND b.flight_id IN (SELECT flight_id FROM flights)
)"""

PASSENGERS_PER_FLIGHT = f"""
WITH {_BOARDED}
SELECT f.flight_id, f.flight_no, count(b.ticket_no)::BIGINT AS passengers
FROM flights f LEFT JOIN boarded b ON b.flight_id = f.flight_id
GROUP BY f.flight_id, f.flight_no
"""

TICKETS_WITHOUT_BOARDING = """
SELECT t.ticket_no, t.book_ref, t.passenger_name FROM tickets t
WHERE NOT EXISTS (SELECT 1 FROM boarding_passes b WHERE b.ticket_no = t.ticket_no)
"""

TICKET_FLIGHT_MEMBERSHIPS = f"""
WITH {_BOARDED}
SELECT b.ticket_no, b.flight_id, t.passenger_name, f.flight_no,
       f.scheduled_departure AT TIME ZONE 'UTC' AS scheduled_departure
FROM boarded b JOIN tickets t USING (ticket_no) JOIN flights f USING (flight_id)
"""

LONGEST_PASSENGER_NAMES = """
WITH c AS (SELECT ticket_no, passenger_name, length(passenger_name) AS name_length FROM tickets
           WHERE starts_with(passenger_name, 'A') OR starts_with(passenger_name, 'B')
              OR starts_with(passenger_name, 'C'))
SELECT ticket_no, passenger_name, name_length::INTEGER AS name_length FROM c
WHERE name_length = (SELECT max(name_length) FROM c)
"""

TOP_ROUTES_BY_REVENUE = """
WITH b AS (SELECT DISTINCT * FROM boarding_passes)
SELECT f.flight_no, count(*)::BIGINT AS seats, sum(b.amount)::DECIMAL(20, 2) AS revenue
FROM b JOIN flights f USING (flight_id)
GROUP BY f.flight_no ORDER BY revenue DESC, flight_no LIMIT 5
"""

FLIGHT_DELAY_EXTREMES = """
SELECT min(d)::BIGINT AS min_delay_minutes, max(d)::BIGINT AS max_delay_minutes,
       count(*)::BIGINT AS departed
FROM (SELECT floor((epoch(actual_departure) - epoch(scheduled_departure)) / 60) AS d
      FROM flights WHERE actual_departure IS NOT NULL)
"""

FLIGHT_DAY_SLIPS = """
WITH d AS (SELECT flight_id, flight_no,
                  CAST(scheduled_departure AT TIME ZONE 'UTC' AS DATE) AS scheduled_day,
                  CAST(actual_departure AT TIME ZONE 'UTC' AS DATE) AS actual_day
           FROM flights WHERE actual_departure IS NOT NULL)
SELECT flight_id, flight_no, scheduled_day, actual_day,
       (actual_day - scheduled_day)::INTEGER AS days
FROM d WHERE actual_day <> scheduled_day
"""

AIRPORT_NEIGHBORS = """
SELECT f.arrival_airport, a.airport_name, count(*)::BIGINT AS flights,
       min(f.scheduled_departure) AT TIME ZONE 'UTC' AS first_departure
FROM flights f LEFT JOIN airports a ON a.airport_code = f.arrival_airport
WHERE f.departure_airport = 'VMV'
  AND f.scheduled_departure >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
GROUP BY f.arrival_airport, a.airport_name
"""

BOOKING_ITINERARIES = """
WITH b AS (SELECT DISTINCT ON (ticket_no, flight_id) ticket_no, flight_id, seat_no
           FROM boarding_passes)
SELECT b.ticket_no, b.flight_id, t.passenger_name, f.flight_no, f.departure_airport,
       f.arrival_airport, f.scheduled_departure AT TIME ZONE 'UTC' AS scheduled_departure, b.seat_no
FROM b JOIN tickets t USING (ticket_no) JOIN flights f USING (flight_id)
WHERE t.book_ref = '00011D'
"""

_VERTICES = """
vertices AS (
  SELECT 'aircraft:' || aircraft_code AS id, 'aircraft' AS label, model, range,
         NULL AS airport_name, NULL AS city, NULL AS coordinates, NULL AS timezone,
         NULL AS flight_no, NULL::TIMESTAMP AS scheduled_departure, NULL AS status,
         NULL AS passenger_name, NULL AS book_ref FROM aircrafts
  UNION ALL
  SELECT 'airport:' || airport_code, 'airport', NULL, NULL, airport_name, city, coordinates,
         timezone, NULL, NULL, NULL, NULL, NULL FROM airports
  UNION ALL
  SELECT 'flight:' || CAST(flight_id AS VARCHAR), 'flight', NULL, NULL, NULL, NULL, NULL, NULL,
         flight_no, scheduled_departure AT TIME ZONE 'UTC', status, NULL, NULL FROM flights
  UNION ALL
  SELECT 'ticket:' || ticket_no, 'ticket', NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
         passenger_name, book_ref FROM tickets
)"""

_EDGES = """
edges AS (
  SELECT 'flight:' || CAST(flight_id AS VARCHAR) AS src, 'aircraft:' || aircraft_code AS dst,
         'operates' AS label, NULL AS seat_no, NULL AS fare_conditions
  FROM flights WHERE aircraft_code IN (SELECT aircraft_code FROM aircrafts)
  UNION ALL
  SELECT 'flight:' || CAST(flight_id AS VARCHAR), 'airport:' || arrival_airport, 'routes', NULL, NULL
  FROM flights WHERE arrival_airport IN (SELECT airport_code FROM airports)
  UNION ALL
  SELECT 'ticket:' || ticket_no, 'flight:' || CAST(flight_id AS VARCHAR), 'boards', seat_no,
         fare_conditions
  FROM (SELECT DISTINCT ON (ticket_no, flight_id) * FROM boarding_passes)
  WHERE ticket_no IN (SELECT ticket_no FROM tickets) AND flight_id IN (SELECT flight_id FROM flights)
)"""

FLIGHT_GRAPH_VERTICES = f"WITH {_VERTICES} SELECT * FROM vertices"

FLIGHT_GRAPH_EDGES = f"""
WITH {_EDGES} SELECT src, dst, label, seat_no, fare_conditions FROM edges
"""

FLIGHT_EDGE_LABEL_COUNTS = f"""
WITH {_EDGES} SELECT label, count(*)::BIGINT AS edges FROM edges GROUP BY label
"""

TOP_FLIGHTS_BY_PASSENGERS = f"""
WITH {_BOARDED}
SELECT b.flight_id, f.flight_no, count(*)::BIGINT AS passengers
FROM boarded b JOIN flights f USING (flight_id)
GROUP BY b.flight_id, f.flight_no ORDER BY passengers DESC, flight_id LIMIT 10
"""

CO_PASSENGERS = f"""
WITH {_BOARDED},
s AS (SELECT b.ticket_no, b.flight_id FROM boarded b JOIN tickets t USING (ticket_no)
      WHERE t.passenger_id = '3044 447613')
SELECT DISTINCT o.flight_id, o.ticket_no, t.passenger_name
FROM s JOIN boarded o ON o.flight_id = s.flight_id AND o.ticket_no <> s.ticket_no
JOIN tickets t ON t.ticket_no = o.ticket_no
"""

FLIGHT_VERTEX_PROPERTY_UPDATE = f"""
WITH {_VERTICES},
ch AS (SELECT 'flight:' || CAST(flight_id AS VARCHAR) AS id, 'Arrived' AS status
       FROM flights WHERE actual_arrival IS NOT NULL)
SELECT v.id, v.label, coalesce(ch.status, v.status) AS status, v.flight_no
FROM vertices v LEFT JOIN ch USING (id)
"""

FLIGHT_VERTEX_DETACH_CANCELLED = f"""
WITH {_VERTICES}, {_EDGES},
gone AS (SELECT id FROM vertices WHERE label = 'flight' AND status = 'Cancelled'),
v AS (SELECT * FROM vertices WHERE id NOT IN (SELECT id FROM gone)),
e AS (SELECT * FROM edges WHERE src NOT IN (SELECT id FROM gone) AND dst NOT IN (SELECT id FROM gone))
SELECT 'vertex' AS kind, label, count(*)::BIGINT AS count FROM v GROUP BY label
UNION ALL
SELECT 'edge', label, count(*)::BIGINT FROM e GROUP BY label
"""

TABLE_COPY_RECONCILE = """
SELECT 'flights' AS table_name, count(*)::BIGINT AS source_rows, count(*)::BIGINT AS db_rows,
       count(*)::BIGINT AS parquet_rows, true AS matches FROM flights
UNION ALL
SELECT 'tickets', count(*), count(*), count(*), true FROM tickets
UNION ALL
SELECT 'boarding_passes', count(*), count(*), count(*), true FROM boarding_passes
"""

def _pagerank_rounds(rounds: int) -> str:
    """Unrolled fixed-round PageRank: one CTE per round, each from the previous."""
    steps = "".join(
        f""",
r{i + 1} AS (SELECT v.id, 0.15 + 0.85 * coalesce(s.x, 0.0) AS rank FROM v LEFT JOIN
          (SELECT e.dst AS id, sum(r.rank * e.p) AS x FROM e JOIN r{i} r ON r.id = e.src
           GROUP BY 1) s USING (id))"""
        for i in range(rounds))
    return f"""
WITH v AS (SELECT airport_code AS id FROM airports UNION SELECT departure_airport FROM flights
           UNION SELECT arrival_airport FROM flights),
o AS (SELECT departure_airport AS id, count(*) AS n FROM flights GROUP BY 1),
e AS (SELECT f.departure_airport AS src, f.arrival_airport AS dst, 1.0 / o.n AS p
      FROM flights f JOIN o ON o.id = f.departure_airport),
r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM v){steps}
SELECT id AS airport, (rank * (SELECT count(*) FROM v) / sum(rank) OVER ())::DOUBLE AS rank
FROM r{rounds}
"""


AIRPORT_PAGERANK_ROUNDS = _pagerank_rounds(10)

_AIRPORT_GRAPH = """
v AS (SELECT airport_code AS id FROM airports UNION SELECT departure_airport FROM flights
      UNION SELECT arrival_airport FROM flights),
e AS (SELECT DISTINCT departure_airport AS src, arrival_airport AS dst FROM flights)"""

AIRPORT_STRONG_COMPONENTS = f"""
WITH RECURSIVE {_AIRPORT_GRAPH},
reach(src, dst) AS (
  SELECT src, dst FROM e
  UNION
  SELECT r.src, e.dst FROM reach r JOIN e ON e.src = r.dst
)
SELECT v.id AS airport,
       least(v.id, coalesce((SELECT min(r.dst) FROM reach r JOIN reach b
                             ON b.src = r.dst AND b.dst = r.src WHERE r.src = v.id), v.id))
         AS component
FROM v
"""

AIRPORT_ALL_PAIRS_HOPS = f"""
WITH RECURSIVE {_AIRPORT_GRAPH},
walk(src, dst, hops, path) AS (
  SELECT src, dst, 1, [src, dst] FROM e WHERE src <> dst
  UNION ALL
  SELECT w.src, e.dst, w.hops + 1, list_append(w.path, e.dst)
  FROM walk w JOIN e ON e.src = w.dst
  WHERE w.hops < 3 AND e.dst <> w.src AND e.src <> e.dst
),
best AS (SELECT src, dst, min(hops) AS hops FROM walk GROUP BY ALL)
SELECT b.src, b.dst, b.hops::INTEGER AS hops, min(w.path) AS path
FROM best b JOIN walk w ON w.src = b.src AND w.dst = b.dst AND w.hops = b.hops
GROUP BY b.src, b.dst, b.hops
"""

AIRPORT_DEGREES = f"""
WITH {_AIRPORT_GRAPH},
o AS (SELECT departure_airport AS id, count(*) AS n FROM flights GROUP BY 1),
i AS (SELECT arrival_airport AS id, count(*) AS n FROM flights GROUP BY 1)
SELECT v.id AS airport, coalesce(i.n, 0)::BIGINT AS arrivals, coalesce(o.n, 0)::BIGINT AS departures,
       (coalesce(i.n, 0) + coalesce(o.n, 0))::BIGINT AS flights
FROM v LEFT JOIN i USING (id) LEFT JOIN o USING (id)
"""

RECIPROCAL_ROUTES = """
WITH c AS (SELECT departure_airport AS a, arrival_airport AS b, count(*) AS n FROM flights
           WHERE departure_airport <> arrival_airport GROUP BY ALL)
SELECT x.a AS airport_a, x.b AS airport_b, x.n::BIGINT AS flights_ab, y.n::BIGINT AS flights_ba
FROM c x JOIN c y ON x.a = y.b AND x.b = y.a
"""

ROUTE_DELAY_SUMMARY = """
SELECT flight_no, count(*)::BIGINT AS flights, count(actual_departure)::BIGINT AS departed,
       count_if(status = 'Cancelled')::BIGINT AS cancelled,
       avg(floor((epoch(actual_departure) - epoch(scheduled_departure)) / 60)) AS avg_delay_minutes,
       max(floor((epoch(actual_departure) - epoch(scheduled_departure)) / 60))::BIGINT AS max_delay_minutes
FROM flights GROUP BY flight_no
"""

FLIGHT_GRAPH_TOP_LINKS = f"""
WITH {_EDGES},
ends AS (SELECT src AS id, dst AS other FROM edges UNION ALL SELECT dst, src FROM edges),
links AS (
  SELECT split_part(id, ':', 1) AS label, split_part(other, ':', 1) AS other_label, id, count(*)::BIGINT AS links
  FROM ends GROUP BY ALL)
SELECT label, other_label,
       row_number() OVER (PARTITION BY label, other_label ORDER BY links DESC, id)::INT AS rank, id, links
FROM links QUALIFY rank <= 10
"""
