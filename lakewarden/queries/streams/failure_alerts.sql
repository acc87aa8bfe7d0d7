WITH {parsed_events}
SELECT event_id, event_time, job_name, state, message
FROM job_deliveries
WHERE state IN ('FAILED', 'TIMEOUT', 'STOPPED')
