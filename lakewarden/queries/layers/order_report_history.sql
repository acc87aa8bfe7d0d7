WITH {cleaned_tables},
loads AS (SELECT DISTINCT ingestion_date AS report_date FROM raw_orders),
known AS (
    SELECT report_date, order_id, order_purchase_timestamp
    FROM loads LEFT JOIN valid_orders ON ingestion_date <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, order_id ORDER BY preference) = 1
)
SELECT report_date, count(order_id) AS total_orders,
       count(order_id) - count(order_purchase_timestamp) AS undated_orders,
       max(order_purchase_timestamp) AS latest_order_time
FROM known
GROUP BY report_date
