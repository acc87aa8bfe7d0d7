WITH {cleaned_tables},
firsts AS (SELECT order_id, min(ingestion_date) AS first_load FROM valid_orders GROUP BY order_id),
loads AS (
    SELECT ingestion_date AS first_load,
           lag(ingestion_date) OVER (ORDER BY ingestion_date) AS previous
    FROM (SELECT DISTINCT ingestion_date FROM raw_orders)
)
SELECT first_load, count(*) AS new_orders,
       count(*) FILTER (order_purchase_timestamp::DATE < previous) AS late_orders,
       avg(first_load - order_purchase_timestamp::DATE) AS avg_lag_days,
       max(first_load - order_purchase_timestamp::DATE)::INTEGER AS max_lag_days
FROM clean_orders JOIN firsts USING (order_id) JOIN loads USING (first_load)
GROUP BY first_load
