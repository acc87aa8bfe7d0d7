WITH {cleaned_tables}
SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(payment_value) AS total_spent,
       avg(payment_value) AS avg_order_value, 'REDACTED' AS customer_city
FROM clean_customers
JOIN clean_orders USING (customer_id)
LEFT JOIN clean_payments USING (order_id)
GROUP BY customer_id
