WITH {cleaned_tables},
bought AS (
    SELECT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS month,
           min(month) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM clean_orders JOIN clean_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_unique_id) AS cohort_persons
    FROM bought
    GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT customer_unique_id) AS active_persons, cohort_persons,
       active_persons / cohort_persons AS retention
FROM bought JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_persons
