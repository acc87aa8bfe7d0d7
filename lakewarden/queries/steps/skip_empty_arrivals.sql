SELECT version_id, bucket, object_key, size_bytes,
       CASE WHEN size_bytes = 0 THEN 'skipped' ELSE 'accepted' END AS decision
FROM lake_objects
