WITH {parsed_events},
versions AS (
    SELECT version_id, object_key, size_bytes, last_modified AT TIME ZONE 'UTC' AS last_modified
    FROM lake_objects
    WHERE bucket = 'lake-raw'
)
SELECT * FROM versions v
WHERE last_modified BETWEEN (SELECT min(event_time) FROM payloads)
                        AND (SELECT max(event_time) FROM payloads)
  AND NOT EXISTS (SELECT 1 FROM arrival_deliveries a
                  WHERE a.object_key = v.object_key AND a.event_time >= v.last_modified)
