-- Every delivery with its payload's fields, and the job and raw-bucket events among them.
payloads AS (
    SELECT event_id, event_time AT TIME ZONE 'UTC' AS event_time,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload::JSON END AS body
    FROM bus_events
),
job_deliveries AS (
    SELECT event_id, event_time, body ->> '$.detail.jobName' AS job_name,
           body ->> '$.detail.jobRunId' AS run_id, body ->> '$.detail.state' AS state,
           body ->> '$.detail.message' AS message,
           CASE WHEN json_type(body, '$.detail.executionTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (body ->> '$.detail.executionTime')::DOUBLE END AS run_seconds
    FROM payloads
    WHERE (body ->> '$.source') = 'aws.glue'
      AND (body ->> '$."detail-type"') = 'Glue Job State Change'
),
arrival_deliveries AS (
    SELECT event_id, event_time, body ->> '$.detail.object.key' AS object_key
    FROM payloads
    WHERE (body ->> '$.source') = 'aws.s3'
      AND (body ->> '$."detail-type"') = 'Object Created'
      AND (body ->> '$.detail.bucket.name') = 'lake-raw'
),
ended_runs AS (
    SELECT DISTINCT * FROM job_deliveries
    WHERE state IN ('SUCCEEDED', 'FAILED', 'TIMEOUT', 'STOPPED')
)
