WITH {given_columns},
-- Null stands for all the columns that the role was granted.
requests (request_no, layer, table_name, asked) AS (VALUES
    (1, 'curated', 'sales_metrics', NULL),
    (2, 'curated', 'customer_orders_summary', NULL),
    (3, 'curated', 'order_details_enriched', NULL),
    (4, 'curated', 'customer_orders_summary', ['customer_id', 'total_spent']),
    (5, 'processed', 'orders', ['order_id', 'order_status']),
    (5, 'processed', 'payments', ['order_id', 'payment_value']),
    (6, 'raw', 'customers', ['customer_city'])
),
entries AS (
    SELECT principal, request_no, layer, table_name, size, coalesce(asked, granted) AS used,
           coalesce(list_has_all(granted, used), false) AS covered
    FROM (SELECT DISTINCT principal FROM access_grants)
    CROSS JOIN requests
    JOIN tables USING (layer, table_name)
    LEFT JOIN (SELECT principal, layer, table_name, list(name) AS granted FROM given GROUP BY ALL)
        USING (principal, layer, table_name)
)
SELECT principal, request_no, layer, table_name,
       array_to_string(list_sort(used), ',') AS used_columns,
       bool_and(covered) OVER (PARTITION BY principal, request_no) AS allowed,
       CASE WHEN NOT allowed THEN NULL
            WHEN request_no = 4 THEN (SELECT count(total_spent) FROM ({customer_orders_summary}))
            WHEN request_no = 5
                THEN (SELECT count(*) FROM ({clean_orders}) JOIN ({clean_payments}) USING (order_id))
            ELSE size END AS rows_returned
FROM entries
