WITH {parsed_events}
SELECT run_id, min(job_name) AS job_name,
       min(event_time) FILTER (d.state = 'RUNNING') AS started_at,
       max(event_time) FILTER (d.state <> 'RUNNING') AS ended_at,
       coalesce(last(d.state ORDER BY event_time, event_id) FILTER (d.state <> 'RUNNING'),
                'RUNNING') AS state,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM job_deliveries d
WHERE run_id IS NOT NULL AND d.state IN ('RUNNING', 'SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED')
GROUP BY run_id
