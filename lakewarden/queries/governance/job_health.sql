WITH {parsed_events},
marked AS (
    SELECT *, count(*) FILTER (state = 'SUCCEEDED') OVER job AS successes_so_far,
           row_number() OVER job AS place
    FROM ended_runs
    WINDOW job AS (PARTITION BY job_name ORDER BY event_time, event_id)
),
streaks AS (
    SELECT *, count(*) FILTER (state <> 'SUCCEEDED') OVER (PARTITION BY job_name, successes_so_far)
               AS streak
    FROM marked
)
SELECT job_name, count(*) AS runs, count(*) FILTER (state <> 'SUCCEEDED') AS failures,
       failures / runs AS failure_rate, max(streak) AS longest_failure_streak,
       arg_max(state, place) AS last_state,
       median(run_seconds) FILTER (state = 'SUCCEEDED') AS median_run_seconds
FROM streaks
GROUP BY job_name
