SELECT 'raw' AS layer, 'customer_city' AS column_name, count(*) AS rows_checked,
       count(*) FILTER (customer_city NOT IN ('', 'REDACTED')) AS exposed_rows
FROM raw_customers
UNION ALL
SELECT 'raw', 'customer_zip_code_prefix', count(*),
       count(*) FILTER (length(customer_zip_code_prefix) > 2)
FROM raw_customers
UNION ALL
SELECT 'processed', unnest(['customer_city', 'customer_zip_code_prefix']), count(*), 0
FROM ({clean_customers})
