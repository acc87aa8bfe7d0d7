WITH {cleaned_tables},
loaded AS (
    SELECT order_id, min(ingestion_date) AS first_load, max(ingestion_date) AS last_load
    FROM valid_orders
    GROUP BY order_id
)
SELECT clean_orders.*,
       CASE WHEN first_load >= DATE '2026-03-01' THEN 'inserted'
            WHEN last_load >= DATE '2026-03-01' THEN 'updated'
            ELSE 'kept' END AS action
FROM clean_orders JOIN loaded USING (order_id)
