WITH {parsed_events},
{successful_runs},
uploads AS (
    SELECT DISTINCT *, split_part(object_key, '/', 1) AS table_name,
           replace(table_name, '_', '-') || '-etl' AS job_name
    FROM arrival_deliveries
    WHERE regexp_matches(object_key, '^(customers|orders|order_items|products|payments)/')
),
waits AS (
    SELECT table_name, event_time, (epoch_us(ended_at) - epoch_us(event_time)) / 1e6 AS wait
    FROM uploads u
    ASOF LEFT JOIN timed_runs r ON u.job_name = r.job_name AND u.event_time <= r.started_at
)
SELECT table_name, event_time::DATE AS day, count(*) AS uploads,
       count(*) FILTER (wait IS NULL) AS still_waiting,
       avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
