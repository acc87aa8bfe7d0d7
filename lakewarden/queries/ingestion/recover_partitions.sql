SELECT ingestion_date, count(*) FILTER (ingestion_date < DATE '2026-03-01') AS rows_before,
       count(*) AS rows_after
FROM raw_payments
GROUP BY ingestion_date
