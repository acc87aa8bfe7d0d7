SELECT bucket, object_key, version_id, size_bytes,
       (DATE '2026-04-03' - (last_modified AT TIME ZONE 'UTC')::DATE)::INTEGER AS age_days,
       CASE bucket WHEN 'lake-raw' THEN 30 WHEN 'lake-processed' THEN 90
                   WHEN 'lake-curated' THEN 365 END AS retention_days,
       coalesce(age_days >= retention_days, false) AS expired
FROM lake_objects
QUALIFY row_number() OVER (
    PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC) = 1
