SELECT order_status, count(*) AS total_orders FROM ({clean_orders}) GROUP BY order_status
