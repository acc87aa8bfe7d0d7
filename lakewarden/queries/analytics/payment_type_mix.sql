WITH {cleaned_tables}
SELECT order_year, order_month, payment_type, count(*) AS payments,
       count(DISTINCT order_id) AS total_orders, sum(payment_value) AS total_revenue,
       sum(payment_value)
           / nullif(sum(sum(payment_value)) OVER (PARTITION BY order_year, order_month), 0)
           AS revenue_share,
       avg(payment_installments) AS avg_installments
FROM clean_payments JOIN clean_orders USING (order_id)
GROUP BY order_year, order_month, payment_type
