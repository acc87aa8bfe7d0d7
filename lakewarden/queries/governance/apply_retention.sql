SELECT nullif(COLUMNS(* EXCLUDE (ingestion_date)), ''), ingestion_date
FROM raw_order_items
WHERE DATE '2026-04-03' - ingestion_date < 30
