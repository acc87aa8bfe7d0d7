WITH {cleaned_tables}
SELECT customer_unique_id, count(DISTINCT customer_id) AS accounts,
       greatest(max(c.ingestion_date), max(order_purchase_timestamp)::DATE) AS last_activity,
       (DATE '2026-04-03' - last_activity)::INTEGER AS idle_days
FROM valid_customers c LEFT JOIN clean_orders USING (customer_id)
WHERE preference = 1
GROUP BY customer_unique_id
HAVING idle_days >= 365
