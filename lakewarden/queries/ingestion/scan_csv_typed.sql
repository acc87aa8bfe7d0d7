WITH {uploaded_files}
SELECT object_key, f[1] AS order_id, [{text_as_int} FOR v IN [f[2]]][1] AS order_item_id,
       f[3] AS product_id, f[4] AS seller_id,
       [{text_as_time} FOR v IN [f[5]]][1] AS shipping_limit_date,
       [{text_as_amount} FOR v IN [f[6]]][1] AS price,
       [{text_as_amount} FOR v IN [f[7]]][1] AS freight_value,
       ingestion_date
FROM uploaded_lines
WHERE table_name = 'order_items' AND conforms
