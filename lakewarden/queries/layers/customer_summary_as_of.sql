WITH known_customers AS (FROM raw_customers WHERE ingestion_date <= DATE '2025-12-31'),
known_orders AS (FROM raw_orders WHERE ingestion_date <= DATE '2025-12-31'),
known_payments AS (FROM raw_payments WHERE ingestion_date <= DATE '2025-12-31')
SELECT * EXCLUDE (customer_city) FROM (
    WITH raw_customers AS (FROM known_customers),
    raw_orders AS (FROM known_orders),
    raw_payments AS (FROM known_payments)
    SELECT * FROM ({customer_orders_summary})
)
