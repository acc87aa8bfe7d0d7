WITH {parsed_events}
SELECT job_name, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       count(*) FILTER (state = 'SUCCEEDED') AS successes,
       count(*) FILTER (state <> 'SUCCEEDED') AS failures, avg(run_seconds) AS avg_run_seconds
FROM ended_runs
GROUP BY ALL
