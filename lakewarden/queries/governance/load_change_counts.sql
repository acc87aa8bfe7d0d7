WITH {cleaned_tables},
picks AS (
    SELECT table_name, key_id, key_number, ingestion_date, arg_min(content, preference) AS content
    FROM valid_rows
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(content) OVER (
        PARTITION BY table_name, key_id, key_number ORDER BY ingestion_date) AS previous
    FROM picks
)
SELECT table_name, ingestion_date, count(*) FILTER (previous IS NULL) AS new_keys,
       count(*) FILTER (previous <> content) AS changed_keys,
       count(*) FILTER (previous = content) AS resent_keys
FROM compared
GROUP BY ALL
