{order_details_per_item}
