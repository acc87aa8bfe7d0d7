SELECT order_year, order_month, order_status, count(*) AS total_orders
FROM ({clean_orders})
GROUP BY ALL
