WITH {uploaded_files},
everything AS (
    SELECT table_name, fields AS f, ingestion_date FROM raw_rows
    UNION ALL
    SELECT table_name, f, ingestion_date FROM uploaded_lines WHERE conforms
),
totals AS (
    WITH {regrouped_tables}
    SELECT * FROM ({refresh_lake}) WHERE layer = 'processed'
)
SELECT dataset AS table_name,
       (SELECT count(*) FROM files f WHERE conforms AND f.table_name = dataset) AS files_taken,
       (SELECT count(*) FROM uploaded_lines u WHERE conforms AND u.table_name = dataset)
           AS rows_added,
       row_count AS processed_rows, amount_total
FROM totals
