SELECT nullif(customer_id, '') AS customer_id,
       left(nullif(customer_zip_code_prefix, ''), 2) AS customer_zip_code_prefix
FROM raw_customers
