WITH {cleaned_tables}
SELECT seller_id, count(*) AS units, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT product_id) AS products, sum(price) AS item_revenue,
       count(*) FILTER (shipping_limit_date IS NOT NULL
                        AND order_delivered_carrier_date IS NOT NULL) AS timed_units,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_units,
       late_units / nullif(timed_units, 0) AS late_share
FROM clean_order_items JOIN clean_orders USING (order_id)
GROUP BY seller_id
