WITH {cleaned_tables}
SELECT 'orders' AS child_table, 'customers' AS parent_table, customer_id AS missing_id,
       count(*) AS child_rows
FROM clean_orders ANTI JOIN clean_customers USING (customer_id) GROUP BY ALL
UNION ALL
SELECT 'order_items', 'orders', order_id, count(*)
FROM clean_order_items ANTI JOIN clean_orders USING (order_id) GROUP BY ALL
UNION ALL
SELECT 'order_items', 'products', product_id, count(*)
FROM clean_order_items ANTI JOIN clean_products USING (product_id) GROUP BY ALL
UNION ALL
SELECT 'payments', 'orders', order_id, count(*)
FROM clean_payments ANTI JOIN clean_orders USING (order_id) GROUP BY ALL
