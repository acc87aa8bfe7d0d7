WITH early_orders AS (FROM raw_orders WHERE ingestion_date < DATE '2026-03-01'),
early_payments AS (FROM raw_payments WHERE ingestion_date < DATE '2026-03-01'),
earlier AS (
    WITH raw_orders AS (FROM early_orders), raw_payments AS (FROM early_payments)
    SELECT * FROM ({sales_metrics})
)
SELECT coalesce(n.order_year, e.order_year) AS order_year,
       coalesce(n.order_month, e.order_month) AS order_month,
       n.total_revenue, n.total_orders, n.avg_order_value,
       e.total_revenue AS revenue_before, e.total_orders AS orders_before
FROM ({sales_metrics}) n
FULL JOIN earlier e ON n.order_year IS NOT DISTINCT FROM e.order_year
                   AND n.order_month IS NOT DISTINCT FROM e.order_month
