SELECT order_id, product_id FROM ({order_details_enriched})
