WITH {parsed_events}
SELECT date_trunc('hour', event_time) AS hour_start,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN event_id IN (SELECT event_id FROM arrival_deliveries) THEN 'ingest'
            WHEN event_id IN (SELECT event_id FROM ended_runs WHERE state <> 'SUCCEEDED')
            THEN 'alert'
            ELSE 'unmatched' END AS route,
       count(*) AS deliveries, count(DISTINCT event_id) AS distinct_events
FROM payloads
GROUP BY 1, 2
