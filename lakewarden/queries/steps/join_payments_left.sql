WITH {cleaned_tables}
SELECT order_id, customer_id, sum(payment_value) AS paid,
       nullif(count(payment_value), 0) AS payments
FROM clean_orders LEFT JOIN clean_payments USING (order_id)
GROUP BY order_id, customer_id
