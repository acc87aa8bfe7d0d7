WITH {cleaned_tables},
keyed AS (
    SELECT 'customers' AS table_name, customer_id AS key_id, NULL::INTEGER AS key_number,
           to_json(row(*COLUMNS(* EXCLUDE (ingestion_date))))::VARCHAR AS content, ingestion_date
    FROM typed_customers
    UNION ALL
    SELECT 'orders', order_id, NULL, to_json(row(*COLUMNS(* EXCLUDE (ingestion_date)))),
           ingestion_date
    FROM typed_orders
    UNION ALL
    SELECT 'order_items', order_id, order_item_id,
           to_json(row(*COLUMNS(* EXCLUDE (ingestion_date)))), ingestion_date
    FROM typed_order_items
    UNION ALL
    SELECT 'products', product_id, NULL, to_json(row(*COLUMNS(* EXCLUDE (ingestion_date)))),
           ingestion_date
    FROM typed_products
    UNION ALL
    SELECT 'payments', order_id, payment_sequential,
           to_json(row(*COLUMNS(* EXCLUDE (ingestion_date)))), ingestion_date
    FROM typed_payments
)
SELECT table_name, key_id, key_number, count(*) AS occurrences,
       count(DISTINCT ingestion_date) AS loads, count(DISTINCT content) AS variants
FROM keyed
WHERE key_id IS NOT NULL
GROUP BY table_name, key_id, key_number
HAVING count(*) > 1
