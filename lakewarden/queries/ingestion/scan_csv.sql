WITH {uploaded_files}
SELECT object_key,
       f[list_position(header, 'customer_id')] AS customer_id,
       f[list_position(header, 'customer_unique_id')] AS customer_unique_id,
       f[list_position(header, 'customer_zip_code_prefix')] AS customer_zip_code_prefix,
       f[list_position(header, 'customer_city')] AS customer_city,
       f[list_position(header, 'customer_state')] AS customer_state,
       ingestion_date
FROM uploaded_lines
WHERE table_name = 'customers'
