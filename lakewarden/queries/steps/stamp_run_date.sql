SELECT * REPLACE (DATE '2026-04-03' AS ingestion_date) FROM ({conform_schema})
