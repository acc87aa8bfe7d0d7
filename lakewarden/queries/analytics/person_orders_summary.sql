WITH {cleaned_tables}
SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (payment_value IS NOT NULL) AS paid_orders,
       sum(payment_value) AS total_spent, total_spent / nullif(paid_orders, 0) AS spend_per_order,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM clean_customers
LEFT JOIN clean_orders USING (customer_id)
LEFT JOIN clean_payments USING (order_id)
GROUP BY customer_unique_id
