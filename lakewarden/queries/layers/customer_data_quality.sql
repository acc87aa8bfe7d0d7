WITH {cleaned_tables}
SELECT DATE '2026-04-03' AS report_date, count(*) AS total_records,
       count(customer_id) AS non_null_customer_id,
       count(*) - count(customer_id) AS null_customer_id
FROM clean_customers
