{clean_order_items}
