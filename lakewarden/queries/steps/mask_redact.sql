SELECT nullif(customer_id, '') AS customer_id, 'REDACTED' AS customer_city FROM raw_customers
