"""Reference SQL (DuckDB dialect) for the shopper-event jobs whose results are fixed by the
data (one micro-batch over the whole topic)."""

# Decoded events: one per distinct message whose value is strict JSON with the required string
# fields and an event time of the form yyyy-MM-ddTHH:mm:ssZ.
_DECODED = r"""
msgs AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_records),
parsed AS (SELECT topic, "partition", "offset", key, "timestamp" AS broker_time,
                  try(decode(value)) AS v FROM msgs),
fields AS (SELECT *, json_extract_string(v, '$.event') AS event,
                  json_extract_string(v, '$.shopper.id') AS shopper_id,
                  json_extract_string(v, '$.shopper.name') AS shopper_name,
                  json_extract_string(v, '$.shopper.ipAddress') AS ip_address,
                  json_extract_string(v, '$.product.sku') AS sku,
                  json_extract_string(v, '$.product.name') AS product_name,
                  json_extract_string(v, '$.timestamp') AS ts
           FROM parsed WHERE v IS NOT NULL AND json_valid(v)
             AND json_type(v) = 'OBJECT'),
decoded AS (
  SELECT topic, "partition", "offset", CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS key,
         event, shopper_id, shopper_name, ip_address, sku, product_name,
         strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS event_time,
         broker_time AT TIME ZONE 'UTC' AS broker_time
  FROM fields
  WHERE event IS NOT NULL AND shopper_id IS NOT NULL AND sku IS NOT NULL AND ts IS NOT NULL
    AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
    AND try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
)"""

SHOPPER_EVENT_DECODE = f"WITH {_DECODED} SELECT * FROM decoded"

SHOPPER_EVENTS_TO_DATABASE = f"""
WITH {_DECODED}
SELECT topic, "partition", "offset", event, shopper_id, sku, event_time, 0::BIGINT AS batch_id
FROM decoded
"""

SHOPPER_ACTIVITY_WINDOWS = f"""
WITH {_DECODED}
SELECT to_timestamp(floor(epoch(event_time) / 600) * 600) AT TIME ZONE 'UTC' AS window_start,
       event, count(*)::BIGINT AS events
FROM decoded GROUP BY ALL
"""

DAILY_DISTINCT_SHOPPERS = f"""
WITH {_DECODED}
SELECT CAST(event_time AS DATE) AS day, count(*)::BIGINT AS events,
       count(DISTINCT shopper_id)::BIGINT AS shoppers
FROM decoded GROUP BY ALL
"""

SHOPPER_DAILY_FUNNEL = f"""
WITH {_DECODED}
SELECT CAST(event_time AS DATE) AS day, count_if(event = 'page_view')::BIGINT AS page_views,
       count_if(event = 'add_to_cart')::BIGINT AS cart_adds,
       count_if(event = 'purchase')::BIGINT AS purchases,
       CASE WHEN count_if(event = 'page_view') = 0 THEN NULL
            ELSE count_if(event = 'purchase')::DOUBLE / count_if(event = 'page_view') END AS purchase_rate
FROM decoded GROUP BY 1
"""

SHOPPER_SESSIONS = f"""
WITH {_DECODED},
marked AS (
  SELECT *, event_time - lag(event_time) OVER (PARTITION BY shopper_id ORDER BY event_time)
              > INTERVAL 30 MINUTE AS starts
  FROM decoded),
numbered AS (
  SELECT *, sum(coalesce(starts, FALSE)::INT)
              OVER (PARTITION BY shopper_id ORDER BY event_time RANGE UNBOUNDED PRECEDING) AS session
  FROM marked)
SELECT shopper_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*)::BIGINT AS events, count_if(event = 'purchase')::BIGINT AS purchases
FROM numbered GROUP BY shopper_id, session
"""

SHOPPER_OPEN_CARTS = f"""
WITH {_DECODED},
steps AS (
  SELECT *, count_if(event <> 'add_to_cart') OVER (
              PARTITION BY shopper_id, sku ORDER BY event_time, broker_time, topic, "partition", "offset") AS outs,
         count_if(event <> 'add_to_cart') OVER (PARTITION BY shopper_id, sku) AS all_outs
  FROM decoded WHERE event IN ('add_to_cart', 'remove_from_cart', 'purchase'))
SELECT shopper_id, sku, min(event_time) AS added_at, count(*)::BIGINT AS additions
FROM steps WHERE outs = all_outs AND event = 'add_to_cart' GROUP BY shopper_id, sku
"""
