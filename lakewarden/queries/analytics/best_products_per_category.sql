SELECT product_category_name,
       (row_number() OVER (PARTITION BY product_category_name ORDER BY count(*) DESC, product_id))
           ::INTEGER AS sales_rank,
       product_id, count(*) AS units, count(DISTINCT order_id) AS total_orders,
       sum(price) AS item_revenue
FROM ({order_details_per_item})
GROUP BY product_category_name, product_id
QUALIFY sales_rank <= 10
