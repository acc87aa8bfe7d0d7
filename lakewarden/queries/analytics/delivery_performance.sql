WITH {cleaned_tables},
deliveries AS (
    SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp))
              / 86400e6 AS days
    FROM clean_orders JOIN clean_customers USING (customer_id)
    WHERE order_delivered_customer_date >= order_purchase_timestamp
)
SELECT customer_state, order_year, order_month, count(*) AS delivered_orders, avg(days) AS avg_days,
       median(days) AS median_days,
       count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
           AS late_orders
FROM deliveries
GROUP BY ALL
