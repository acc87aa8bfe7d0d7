WITH {cleaned_tables},
picks AS (
    SELECT customer_id, ingestion_date AS valid_from, customer_unique_id,
           left(customer_zip_code_prefix, 2) AS customer_zip_code_prefix, customer_state
    FROM valid_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id, ingestion_date ORDER BY preference) = 1
),
versions AS (
    SELECT * FROM picks
    WINDOW account AS (PARTITION BY customer_id ORDER BY valid_from)
    QUALIFY lag(customer_unique_id) OVER account IS DISTINCT FROM customer_unique_id
         OR lag(customer_zip_code_prefix) OVER account IS DISTINCT FROM customer_zip_code_prefix
         OR lag(customer_state) OVER account IS DISTINCT FROM customer_state
)
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       valid_to IS NULL AS is_current, customer_unique_id, customer_zip_code_prefix, customer_state
FROM versions
