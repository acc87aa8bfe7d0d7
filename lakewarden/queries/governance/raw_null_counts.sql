WITH {raw_rows}
SELECT table_name, column_name, count(ingestion_date) AS total_records,
       count(v) AS non_null_records, count(ingestion_date) - count(v) AS null_records
FROM (SELECT table_name, unnest(names) AS column_name FROM declared)
LEFT JOIN raw_values USING (table_name, column_name)
GROUP BY ALL
