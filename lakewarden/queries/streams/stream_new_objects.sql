WITH {parsed_events}
SELECT object_key, first(event_id ORDER BY event_time, event_id) AS first_event_id,
       min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT event_id) AS distinct_events, count(*) AS deliveries
FROM arrival_deliveries
WHERE object_key IS NOT NULL
GROUP BY object_key
