WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY bucket, object_key ORDER BY last_modified DESC, version_id DESC) = 1 AS newest
    FROM lake_objects
)
SELECT bucket,
       CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) END AS dataset,
       count(*) FILTER (newest) AS objects,
       (sum(size_bytes) FILTER (newest))::BIGINT AS current_bytes,
       count(*) FILTER (newest AND size_bytes = 0) AS empty_objects,
       count(*) FILTER (NOT newest) AS old_versions,
       coalesce(sum(size_bytes) FILTER (NOT newest), 0)::BIGINT AS old_bytes,
       max(last_modified) AT TIME ZONE 'UTC' AS last_write
FROM versions
GROUP BY bucket, dataset
