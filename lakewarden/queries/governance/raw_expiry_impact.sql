WITH {cleaned_tables},
counts AS (
    SELECT table_name,
           (SELECT count(*) FROM raw_rows r
            WHERE r.table_name = d.table_name AND ingestion_date <= DATE '2026-03-04')
               AS raw_rows_expired,
           (SELECT count(DISTINCT (key_id, key_number)) FROM valid_rows v
            WHERE v.table_name = d.table_name) AS processed_rows_now,
           (SELECT count(DISTINCT (key_id, key_number)) FROM valid_rows v
            WHERE v.table_name = d.table_name AND ingestion_date > DATE '2026-03-04')
               AS processed_rows_after
    FROM declared d
)
SELECT *, processed_rows_now - processed_rows_after AS processed_rows_lost FROM counts
