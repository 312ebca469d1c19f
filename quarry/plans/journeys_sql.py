"""Reference SQL (DuckDB dialect) for the journey and fare jobs with their default parameters."""

AIRPORT_EARLIEST_ARRIVALS = """
WITH RECURSIVE
origin AS (
  SELECT departure_airport AS airport_code, (SELECT min(scheduled_departure) FROM flights) AS arrival
  FROM flights GROUP BY departure_airport ORDER BY count(*) DESC, departure_airport LIMIT 1),
usable AS (
  SELECT * FROM flights WHERE status <> 'Cancelled' AND scheduled_arrival >= scheduled_departure),
taken AS (
  SELECT flight_id, arrival_airport, scheduled_arrival FROM usable JOIN origin
    ON departure_airport = airport_code AND scheduled_departure >= arrival
  UNION
  SELECT n.flight_id, n.arrival_airport, n.scheduled_arrival FROM taken t JOIN usable n
    ON n.departure_airport = t.arrival_airport AND n.scheduled_departure >= t.scheduled_arrival),
reached AS (SELECT * FROM origin UNION ALL SELECT arrival_airport, scheduled_arrival FROM taken)
SELECT airport_code, min(arrival) AT TIME ZONE 'UTC' AS arrival FROM reached GROUP BY airport_code
"""

PASSENGER_CONNECTIONS = """
WITH legs AS (SELECT DISTINCT ticket_no, f.* FROM boarding_passes JOIN flights f USING (flight_id))
SELECT a.ticket_no, a.flight_id AS first_flight_id, b.flight_id AS second_flight_id, passenger_name,
       airport_code, floor(epoch_us(b.scheduled_departure - a.scheduled_arrival) / 60000000)::BIGINT AS wait_minutes
FROM legs a JOIN legs b ON a.ticket_no = b.ticket_no AND a.flight_id <> b.flight_id
 AND b.departure_airport = a.arrival_airport AND b.scheduled_departure >= a.scheduled_arrival
JOIN airports ON airport_code = a.arrival_airport
JOIN tickets t ON t.ticket_no = a.ticket_no
"""

ROUTE_NETWORK_FROM_DATABASE = """
SELECT flight_no, departure_airport, arrival_airport, count(*)::BIGINT AS flights,
       min(scheduled_departure) AT TIME ZONE 'UTC' AS first_departure,
       max(scheduled_departure) AT TIME ZONE 'UTC' AS last_departure
FROM flights GROUP BY ALL
"""

FARE_FEED_DISCOUNTS = """
SELECT ticket_no, flight_id, passenger_name, fare_conditions, amount,
       (amount * 0.8)::DECIMAL(12, 3) AS less_amount
FROM (SELECT DISTINCT ticket_no, flight_id, fare_conditions, amount FROM boarding_passes)
LEFT JOIN tickets USING (ticket_no)
"""

FARE_REVENUE_REPORT = """
SELECT date_trunc('month', scheduled_departure AT TIME ZONE 'UTC')::DATE AS month, departure_airport,
       fare_conditions, count(*)::BIGINT AS seats, count(DISTINCT ticket_no)::BIGINT AS tickets,
       sum(amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT ticket_no, flight_id, fare_conditions, amount FROM boarding_passes)
JOIN flights USING (flight_id)
GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0
"""

CANCELLED_FLIGHT_REBOOKING = """
WITH hit AS (
  SELECT f.flight_id, book_ref, list_sort(list(DISTINCT ticket_no)) AS tickets,
         (SELECT n.flight_id FROM flights n
          WHERE n.departure_airport = f.departure_airport AND n.arrival_airport = f.arrival_airport
            AND n.status <> 'Cancelled' AND n.scheduled_departure > f.scheduled_departure
          ORDER BY n.scheduled_departure, n.flight_id LIMIT 1) AS new_flight_id
  FROM flights f JOIN boarding_passes USING (flight_id) JOIN tickets USING (ticket_no)
  WHERE f.status = 'Cancelled'
  GROUP BY f.flight_id, book_ref, f.departure_airport, f.arrival_airport, f.scheduled_departure),
members AS (
  SELECT book_ref, unnest(json_keys(contact_data)) AS kind, contact_data
  FROM tickets WHERE json_valid(contact_data) AND json_type(contact_data) = 'OBJECT'),
kinds AS (
  SELECT book_ref, kind, list_sort(list(DISTINCT json_extract_string(contact_data, '$."' || kind || '"'))) AS found
  FROM members WHERE json_type(contact_data, '$."' || kind || '"') = 'VARCHAR' GROUP BY ALL),
contacts AS (SELECT book_ref, map(list(kind), list(found)) AS contacts FROM kinds GROUP BY book_ref)
SELECT flight_id, book_ref, tickets, new_flight_id, coalesce(contacts, MAP {}) AS contacts
FROM hit LEFT JOIN contacts USING (book_ref)
"""
