WITH sales AS (
    SELECT make_date(order_year, order_month, 1) AS month_start, total_revenue, total_orders
    FROM ({sales_metrics})
    WHERE order_year IS NOT NULL
),
months AS (
    SELECT month_start, coalesce(total_revenue, 0) AS total_revenue,
           coalesce(total_orders, 0) AS total_orders
    FROM (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
                     AS month_start
          FROM sales)
    LEFT JOIN sales USING (month_start)
)
SELECT *, sum(total_revenue) OVER in_order AS running_revenue,
       total_revenue / nullif(lag(total_revenue) OVER in_order, 0) AS ratio_to_last_month,
       total_revenue / nullif(lag(total_revenue, 12) OVER in_order, 0) AS ratio_to_last_year
FROM months
WINDOW in_order AS (ORDER BY month_start)
