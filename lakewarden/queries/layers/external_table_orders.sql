WITH {cleaned_tables}
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_year, order_month
FROM clean_orders
