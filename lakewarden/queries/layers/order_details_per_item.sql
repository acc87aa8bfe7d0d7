WITH {cleaned_tables}
SELECT order_id, order_item_id, customer_id, order_purchase_timestamp, product_id, price,
       freight_value, product_category_name, price + freight_value AS total_price
FROM clean_order_items
JOIN clean_orders USING (order_id)
JOIN clean_products USING (product_id)
