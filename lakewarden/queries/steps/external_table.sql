SELECT product_id, product_category_name, ingestion_date FROM ({clean_products})
