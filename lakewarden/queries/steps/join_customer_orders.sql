WITH {cleaned_tables}
SELECT order_id, customer_id, customer_unique_id
FROM clean_customers JOIN clean_orders USING (customer_id)
