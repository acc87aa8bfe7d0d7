WITH {parsed_events},
sized AS (
    SELECT event_id, event_time, object_key,
           (SELECT o.size_bytes FROM lake_objects o
            WHERE o.bucket = 'lake-raw' AND o.object_key = a.object_key
              AND o.last_modified AT TIME ZONE 'UTC' <= a.event_time
            ORDER BY o.last_modified DESC, o.version_id DESC LIMIT 1) AS size_bytes
    FROM arrival_deliveries a
)
SELECT *, CASE WHEN size_bytes IS NULL THEN 'missing' WHEN size_bytes = 0 THEN 'skipped'
               ELSE 'accepted' END AS decision
FROM sized
