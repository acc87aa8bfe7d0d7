SELECT * EXCLUDE (total_price) FROM ({order_details_enriched})
