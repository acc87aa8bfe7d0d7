WITH {cleaned_tables}
SELECT customer_state, customer_zip_code_prefix, count(*) AS accounts,
       count(DISTINCT customer_unique_id) AS persons, persons < 5 AS at_risk
FROM clean_customers
GROUP BY customer_state, customer_zip_code_prefix
