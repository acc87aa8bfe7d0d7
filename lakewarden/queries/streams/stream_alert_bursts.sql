WITH {parsed_events},
pauses AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY job_name ORDER BY event_time) AS pause
    FROM ended_runs
    WHERE state <> 'SUCCEEDED'
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY job_name ORDER BY event_time) AS burst
    FROM pauses
)
SELECT job_name, min(event_time) AS burst_start, max(event_time) AS burst_end, count(*) AS failures,
       first(message ORDER BY event_time, event_id) AS first_message,
       last(state ORDER BY event_time, event_id) AS last_state
FROM numbered
GROUP BY job_name, burst
