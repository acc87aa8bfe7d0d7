SELECT bucket, array_to_string(string_split(object_key, '/')[:-2], '/') AS folder,
       count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS files_needed
FROM ({expire_lake_objects})
GROUP BY bucket, folder
HAVING files >= 2 * files_needed
