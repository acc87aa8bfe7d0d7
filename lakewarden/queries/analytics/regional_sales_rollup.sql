WITH {cleaned_tables}
SELECT CASE grouping(customer_state, customer_zip_code_prefix)
            WHEN 0 THEN 'zip' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       customer_state, customer_zip_code_prefix, sum(payment_value) AS total_revenue,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_unique_id) AS persons
FROM clean_payments
JOIN clean_orders USING (order_id)
JOIN clean_customers USING (customer_id)
GROUP BY ROLLUP (customer_state, customer_zip_code_prefix)
HAVING count(*) > 0
