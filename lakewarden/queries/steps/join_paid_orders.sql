WITH {cleaned_tables}
SELECT order_id, order_year, order_month, sum(payment_value) AS paid, count(*) AS payments
FROM clean_orders JOIN clean_payments USING (order_id)
GROUP BY ALL
