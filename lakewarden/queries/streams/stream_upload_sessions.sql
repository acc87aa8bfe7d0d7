WITH {parsed_events},
arrivals AS (
    SELECT DISTINCT *, split_part(object_key, '/', 1) AS table_name
    FROM arrival_deliveries
    WHERE regexp_matches(object_key, '^(customers|orders|order_items|products|payments)/')
),
pauses AS (
    SELECT *,
           event_time - lag(event_time) OVER (PARTITION BY table_name ORDER BY event_time) AS pause
    FROM arrivals
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
              OVER (PARTITION BY table_name ORDER BY event_time) AS session
    FROM pauses
)
SELECT table_name, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS events, count(DISTINCT object_key) AS objects
FROM numbered
GROUP BY table_name, session
