SELECT order_id, order_item_id, price + freight_value AS total_price FROM ({clean_order_items})
