WITH {cleaned_tables}
SELECT DATE '2026-04-03' AS report_date, max(order_purchase_timestamp) AS latest_order_time
FROM clean_orders
