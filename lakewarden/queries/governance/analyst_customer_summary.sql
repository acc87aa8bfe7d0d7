SELECT customer_id, total_orders FROM ({customer_orders_summary})
