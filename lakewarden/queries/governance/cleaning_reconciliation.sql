WITH {cleaned_tables},
loaded AS (SELECT table_name, ingestion_date, count(*) AS size FROM raw_rows GROUP BY ALL)
SELECT table_name, ingestion_date, size AS raw_rows, size - count(preference) AS rejected_rows,
       count(*) FILTER (preference > 1) AS superseded_rows,
       count(*) FILTER (preference = 1) AS kept_rows
FROM loaded LEFT JOIN valid_rows USING (table_name, ingestion_date)
GROUP BY table_name, ingestion_date, size
