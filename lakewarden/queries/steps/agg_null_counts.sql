SELECT count(*) AS total_records, count(nullif(customer_id, '')) AS non_null_customer_id,
       total_records - non_null_customer_id AS null_customer_id
FROM raw_customers
