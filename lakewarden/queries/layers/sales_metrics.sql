WITH {cleaned_tables}
SELECT order_year, order_month, sum(payment_value) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, avg(payment_value) AS avg_order_value
FROM clean_orders JOIN clean_payments USING (order_id)
GROUP BY order_year, order_month
