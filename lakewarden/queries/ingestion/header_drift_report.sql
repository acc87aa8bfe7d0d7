WITH {uploaded_files},
named AS (
    SELECT *, unnest(list_distinct(header || names)) AS column_name
    FROM files
    WHERE table_name IS NOT NULL AND header IS NOT NULL
),
findings AS (
    SELECT table_name, column_name, ingestion_date,
           CASE WHEN NOT list_contains(names, column_name) THEN 'unknown'
                WHEN NOT list_contains(header, column_name) THEN 'missing'
                WHEN list_position(header, column_name) <> list_position(names, column_name)
                THEN 'moved' END AS drift
    FROM named
)
SELECT table_name, column_name, drift, count(*) AS files, min(ingestion_date) AS first_seen,
       max(ingestion_date) AS last_seen
FROM findings
WHERE drift IS NOT NULL
GROUP BY ALL
