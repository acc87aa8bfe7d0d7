SELECT * FROM raw_orders WHERE order_id <> '' AND customer_id <> ''
