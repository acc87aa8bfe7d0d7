WITH bought AS (
    SELECT order_purchase_timestamp::DATE AS order_date, order_id FROM ({clean_orders})
),
days AS (
    SELECT order_date, count(order_id) AS total_orders
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
                     AS order_date
          FROM bought)
    LEFT JOIN bought USING (order_date)
    GROUP BY order_date
),
compared AS (
    SELECT *,
           CASE WHEN count(*) OVER weeks = 28 THEN median(total_orders) OVER weeks END AS baseline
    FROM days
    WINDOW weeks AS (ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN baseline IS NULL THEN NULL
               WHEN total_orders > 2 * baseline THEN 'spike'
               WHEN 2 * total_orders < baseline THEN 'drop'
               ELSE 'normal' END AS flag
FROM compared
