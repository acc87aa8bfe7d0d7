WITH {cleaned_tables}
SELECT order_id, order_item_id, product_id, customer_id
FROM clean_orders JOIN clean_order_items USING (order_id)
