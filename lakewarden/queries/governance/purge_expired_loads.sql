WITH {uploaded_files},
everything AS MATERIALIZED (
    SELECT table_name, fields AS f, ingestion_date, true AS original FROM raw_rows
    UNION ALL
    SELECT table_name, f, ingestion_date, false FROM uploaded_lines
    WHERE conforms AND ingestion_date > DATE '2026-03-04'
),
before AS ({refresh_lake}),
after AS (WITH {regrouped_tables} FROM ({refresh_lake}))
SELECT layer, dataset, before.row_count AS rows_before, before.row_count AS rows_after_purge,
       after.row_count AS rows_at_end, after.amount_total, NULL::DATE AS oldest_load
FROM before JOIN after USING (layer, dataset)
UNION ALL
SELECT 'raw', table_name, count(*) FILTER (original), count(*) FILTER (original AND retained),
       count(*) FILTER (retained), NULL, min(ingestion_date) FILTER (retained)
FROM declared
LEFT JOIN (SELECT *, ingestion_date > DATE '2026-03-04' AS retained FROM everything)
    USING (table_name)
GROUP BY table_name
