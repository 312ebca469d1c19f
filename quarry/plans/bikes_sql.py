"""Reference SQL (DuckDB dialect) for the bike-share jobs, over views named after the input
tables. Each constant states what the job of the same name returns with its default
parameters; the tests run it with DuckDB and compare it with the Spark job."""

# Valid trips: one row per trip_id, both dates parsed, both stations present.
_VALID = """
valid_trips AS (
  SELECT DISTINCT trip_id, start_station AS src, end_station AS dst,
         try_strptime(start_date, '%m/%d/%Y %H:%M') AS start_ts,
         try_strptime(end_date, '%m/%d/%Y %H:%M') AS end_ts,
         duration, start_terminal, end_terminal, bike_no
  FROM bike_trips
  WHERE try_strptime(start_date, '%m/%d/%Y %H:%M') IS NOT NULL
    AND try_strptime(end_date, '%m/%d/%Y %H:%M') IS NOT NULL
    AND start_station IS NOT NULL AND end_station IS NOT NULL
),
verts AS (
  SELECT name AS station FROM stations
  UNION SELECT src FROM valid_trips
  UNION SELECT dst FROM valid_trips
)"""

BIKE_TRIP_INGEST = f"""
WITH {_VALID}
SELECT trip_id, src, dst, start_ts, end_ts, duration, start_terminal, end_terminal,
       src IN (SELECT name FROM stations) AS src_known,
       dst IN (SELECT name FROM stations) AS dst_known
FROM valid_trips
"""

SAME_DAY_ROUND_TRIPS = f"""
WITH {_VALID}
SELECT e.src AS start_station, e.dst AS end_station, count(*)::BIGINT AS count
FROM valid_trips e JOIN valid_trips e2
  ON e2.src = e.dst AND e2.dst = e.src AND e.trip_id <> e2.trip_id
 AND e.end_ts < e2.start_ts AND CAST(e.end_ts AS DATE) = CAST(e2.start_ts AS DATE)
GROUP BY 1, 2
ORDER BY count DESC, start_station, end_station
LIMIT 10
"""

LEAST_CONNECTED_STATION = f"""
WITH {_VALID},
ends AS (SELECT src AS station, dst AS other FROM valid_trips
         UNION ALL SELECT dst, src FROM valid_trips)
SELECT station, count(*)::BIGINT AS degree,
       count(DISTINCT CASE WHEN other <> station THEN other END)::BIGINT AS neighbors
FROM ends GROUP BY station ORDER BY degree, station LIMIT 1
"""

STATION_HOURLY_TRAFFIC = f"""
WITH {_VALID}
SELECT src, dst, hour(start_ts)::INT AS start_hour, count(*)::BIGINT AS trips
FROM valid_trips
WHERE src = 'Harbor Transit Center' OR dst = 'Harbor Transit Center'
GROUP BY ALL
"""

STATION_PEAK_HOURS = f"""
WITH {_VALID},
c AS (SELECT 'in' AS direction, hour(end_ts) AS hour FROM valid_trips
      WHERE dst = 'Harbor Transit Center'
      UNION ALL
      SELECT 'out', hour(start_ts) FROM valid_trips WHERE src = 'Harbor Transit Center'),
g AS (SELECT direction, hour, count(*) AS trips FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY trips DESC, hour) AS rn FROM g)
SELECT 'Harbor Transit Center' AS station, direction, hour::INT AS hour, trips::BIGINT AS trips
FROM r WHERE rn = 1
"""

STATION_STAR = f"""
WITH {_VALID}
SELECT src, dst, count(*)::BIGINT AS trips FROM valid_trips
WHERE src = 'Harbor Transit Center' OR dst = 'Harbor Transit Center'
GROUP BY ALL
"""

STATION_DEGREES = f"""
WITH {_VALID},
o AS (SELECT src AS station, count(*) AS n FROM valid_trips GROUP BY 1),
i AS (SELECT dst AS station, count(*) AS n FROM valid_trips GROUP BY 1)
SELECT station, coalesce(i.n, 0)::BIGINT AS in_degree, coalesce(o.n, 0)::BIGINT AS out_degree,
       (coalesce(i.n, 0) + coalesce(o.n, 0))::BIGINT AS degree
FROM verts LEFT JOIN i USING (station) LEFT JOIN o USING (station)
"""

_TRIANGLES = f"""
WITH {_VALID},
adj AS (SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS w
        FROM valid_trips WHERE src <> dst),
tri AS (SELECT a.u AS x, a.w AS y, b.w AS z
        FROM adj a JOIN adj b ON a.u = b.u AND a.w < b.w
        JOIN adj c ON c.u = a.w AND c.w = b.w),
per AS (SELECT s, count(*) AS t FROM (SELECT x AS s FROM tri UNION ALL SELECT y FROM tri
                                      UNION ALL SELECT z FROM tri) GROUP BY s),
deg AS (SELECT s, count(*) AS d FROM (SELECT u AS s FROM adj UNION ALL SELECT w FROM adj) GROUP BY s)
"""

STATION_TRIANGLES = _TRIANGLES + """
SELECT station, coalesce(t, 0)::BIGINT AS triangles FROM verts LEFT JOIN per ON per.s = station
"""

STATION_CLUSTERING = _TRIANGLES + """
SELECT station, coalesce(d, 0)::BIGINT AS neighbors, coalesce(t, 0)::BIGINT AS triangles,
       CASE WHEN coalesce(d, 0) >= 2 THEN 2.0 * coalesce(t, 0) / (d * (d - 1)) ELSE 0.0 END
         AS coefficient
FROM verts LEFT JOIN per ON per.s = station LEFT JOIN deg ON deg.s = station
"""

BIKE_GRAPH_EXPORT = f"""
WITH {_VALID}
SELECT (SELECT count(*) FROM verts)::BIGINT AS vertices,
       (SELECT count(*) FROM valid_trips)::BIGINT AS edges, true AS csv_matches
"""

STATION_RECIPROCAL_PAIRS = f"""
WITH {_VALID},
c AS (SELECT src, dst, count(*) AS n FROM valid_trips WHERE src <> dst GROUP BY ALL)
SELECT x.src AS a, x.dst AS b, x.n::BIGINT AS trips_ab, y.n::BIGINT AS trips_ba
FROM c x JOIN c y ON x.src = y.dst AND x.dst = y.src
"""

STATION_MUTUAL_LINKS = f"""
WITH {_VALID},
e AS (SELECT DISTINCT src, dst FROM valid_trips WHERE src <> dst),
r AS (SELECT e1.src AS a, e1.dst AS b FROM e e1 JOIN e e2 ON e1.src = e2.dst AND e1.dst = e2.src)
SELECT r1.a, r1.b, r2.b AS c FROM r r1 JOIN r r2 ON r1.b = r2.a WHERE r1.a <> r2.b
"""

STATION_UNDIRECTED_EDGES = f"""
WITH {_VALID}
SELECT least(src, dst) AS u, greatest(src, dst) AS v, count(*)::BIGINT AS trips
FROM valid_trips GROUP BY ALL
"""

STATION_LINKS_BOTH_DIRECTIONS = f"""
WITH {_VALID},
und AS (SELECT least(src, dst) AS u, greatest(src, dst) AS v, count(*)::BIGINT AS trips
        FROM valid_trips GROUP BY ALL)
SELECT u AS src, v AS dst, trips FROM und
UNION ALL SELECT v, u, trips FROM und WHERE u <> v
"""

STATION_FASTEST_LINKS = f"""
WITH {_VALID}
SELECT src, dst, min(duration)::BIGINT AS min_duration, count(*)::BIGINT AS trips
FROM valid_trips GROUP BY ALL
"""

STATION_WEIGHTED_DEGREES = f"""
WITH {_VALID},
o AS (SELECT src AS station, sum(duration / 3600.0) AS w FROM valid_trips GROUP BY 1),
i AS (SELECT dst AS station, sum(duration / 3600.0) AS w FROM valid_trips GROUP BY 1)
SELECT station, coalesce(o.w, 0.0)::DOUBLE AS out_weight, coalesce(i.w, 0.0)::DOUBLE AS in_weight,
       (coalesce(o.w, 0.0) + coalesce(i.w, 0.0))::DOUBLE AS weight
FROM verts LEFT JOIN o USING (station) LEFT JOIN i USING (station)
"""

BIKE_RELAY_CHAINS = f"""
WITH {_VALID}
SELECT e1.src AS a, e1.dst AS b, e2.dst AS c, count(*)::BIGINT AS chains
FROM valid_trips e1 JOIN valid_trips e2
  ON e1.bike_no = e2.bike_no AND e1.dst = e2.src AND e1.trip_id <> e2.trip_id
 AND e1.end_ts <= e2.start_ts AND CAST(e1.end_ts AS DATE) = CAST(e2.start_ts AS DATE)
GROUP BY ALL
"""

STATION_SUBGRAPH = f"""
WITH {_VALID},
k AS (SELECT DISTINCT name FROM stations WHERE landmark = 'Bayside')
SELECT trip_id, src, dst, duration FROM valid_trips
WHERE duration < 3600 AND src IN (SELECT name FROM k) AND dst IN (SELECT name FROM k)
"""

STATION_VERTEX_MERGE = """
WITH ex AS (
  SELECT s.name, s.station_id, s.landmark, s.dockcount
  FROM stations s JOIN (SELECT name, min(station_id) AS id FROM stations GROUP BY name) m
    ON s.name = m.name AND s.station_id = m.id),
ends AS (SELECT start_station AS n FROM bike_trips UNION SELECT end_station FROM bike_trips)
SELECT name, station_id, landmark, dockcount, false AS created FROM ex
UNION ALL
SELECT n, NULL::INTEGER, NULL::VARCHAR, NULL::INTEGER, true FROM ends
WHERE n IS NOT NULL AND n NOT IN (SELECT name FROM ex)
"""

STATION_GRAPH_REMOVE_PAIRS = f"""
WITH {_VALID}
SELECT trip_id, src, dst FROM valid_trips
WHERE NOT ((src = 'Harbor Transit Center' AND dst = 'Mill Park')
        OR (src = 'Mill Park' AND dst = 'Harbor Transit Center'))
"""

STATION_COMPONENTS = f"""
WITH RECURSIVE {_VALID},
e AS (SELECT src AS x, dst AS y FROM valid_trips UNION SELECT dst, src FROM valid_trips),
reach(x, y) AS (SELECT station, station FROM verts UNION SELECT r.x, e.y FROM reach r JOIN e ON e.x = r.y)
SELECT x AS station, min(y) AS component FROM reach GROUP BY x
"""

BIKE_DAILY_TRIPS = f"""
WITH {_VALID},
kinds AS (SELECT DISTINCT trip_id, subscriber_type FROM bike_trips)
SELECT CAST(v.start_ts AS DATE) AS day, count(*)::BIGINT AS trips,
       count_if(k.subscriber_type = 'Subscriber')::BIGINT AS subscriber_trips,
       count_if(k.subscriber_type = 'Customer')::BIGINT AS customer_trips,
       count(DISTINCT v.bike_no)::BIGINT AS bikes, avg(v.duration) / 60.0 AS avg_minutes
FROM valid_trips v LEFT JOIN kinds k USING (trip_id)
GROUP BY 1
"""

BUSIEST_STATIONS = f"""
WITH {_VALID},
o AS (SELECT src AS station, count(*) AS n FROM valid_trips GROUP BY 1),
i AS (SELECT dst AS station, count(*) AS n FROM valid_trips GROUP BY 1)
SELECT station, coalesce(o.n, 0)::BIGINT AS departures, coalesce(i.n, 0)::BIGINT AS arrivals,
       (coalesce(o.n, 0) + coalesce(i.n, 0))::BIGINT AS trips
FROM o FULL JOIN i USING (station)
ORDER BY trips DESC, station LIMIT 10
"""

LEAST_LINKED_STATION_TRAFFIC = f"""
WITH {_VALID},
linked AS (SELECT * FROM valid_trips WHERE src <> dst AND src IN (SELECT name FROM stations)
             AND dst IN (SELECT name FROM stations)),
ends AS (SELECT src AS station, dst AS other FROM linked UNION SELECT dst, src FROM linked),
chosen AS (SELECT station, count(*)::BIGINT AS neighbors FROM ends
           GROUP BY station ORDER BY neighbors, station LIMIT 1)
SELECT station, neighbors, src, dst, hour(start_ts)::INT AS hour, count(*)::BIGINT AS trips
FROM linked JOIN chosen ON station IN (src, dst) GROUP BY ALL
"""

BIKE_RELOCATIONS = f"""
WITH {_VALID},
moves AS (
  SELECT lag(end_terminal) OVER (PARTITION BY bike_no ORDER BY start_ts, trip_id) AS from_terminal,
         start_terminal AS to_terminal
  FROM valid_trips)
SELECT from_terminal, to_terminal, a.name AS from_station, b.name AS to_station,
       count(*)::BIGINT AS relocations
FROM moves LEFT JOIN stations a ON a.station_id = from_terminal
LEFT JOIN stations b ON b.station_id = to_terminal
WHERE from_terminal <> to_terminal GROUP BY ALL
"""

STATION_PEAK_PARKING = f"""
WITH {_VALID},
stays AS (
  SELECT end_terminal, end_ts AS begins,
         lead(start_ts) OVER (PARTITION BY bike_no ORDER BY start_ts, trip_id) AS ends
  FROM valid_trips),
kept AS (SELECT * FROM stays WHERE end_terminal IS NOT NULL AND (ends IS NULL OR begins < ends)),
times AS (SELECT end_terminal, begins AS t FROM kept
          UNION SELECT end_terminal, ends FROM kept WHERE ends IS NOT NULL),
held AS (
  SELECT t.end_terminal, t.t, count(*) FILTER (k.begins <= t.t AND (k.ends IS NULL OR t.t < k.ends)) AS bikes,
         least(lead(t.t) OVER (PARTITION BY t.end_terminal ORDER BY t.t), (SELECT max(end_ts) FROM valid_trips)) AS until
  FROM times t JOIN kept k USING (end_terminal) GROUP BY t.end_terminal, t.t)
SELECT station_id, name, dockcount, coalesce(max(bikes), 0)::BIGINT AS peak_bikes,
       arg_max(t, (bikes, -epoch(t))) AS peak_at,
       coalesce(sum(greatest(date_diff('minute', t, until), 0)) FILTER (bikes > dockcount), 0)::BIGINT AS overfull_minutes
FROM stations LEFT JOIN held ON end_terminal = station_id GROUP BY station_id, name, dockcount
"""
