{clean_orders}
