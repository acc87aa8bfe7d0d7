SELECT year(order_purchase_timestamp)::INTEGER AS order_year,
       month(order_purchase_timestamp)::INTEGER AS order_month, product_category_name,
       count(*) AS units, count(DISTINCT order_id) AS total_orders, sum(price) AS item_revenue,
       sum(freight_value) AS freight_total,
       sum(price) / nullif(sum(sum(price)) OVER (PARTITION BY order_year, order_month), 0)
           AS revenue_share
FROM ({order_details_per_item})
GROUP BY order_year, order_month, product_category_name
