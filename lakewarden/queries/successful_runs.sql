-- The runs that ended well, and those among them whose start is known and sound.
successful_runs AS (FROM ({stream_job_runs}) WHERE state = 'SUCCEEDED'),
timed_runs AS (
    SELECT job_name, started_at, min(ended_at) AS ended_at
    FROM successful_runs
    WHERE started_at <= ended_at
    GROUP BY ALL
)
