WITH {cleaned_tables}
SELECT order_id, order_item_id, product_id, product_category_name
FROM clean_order_items JOIN clean_products USING (product_id)
