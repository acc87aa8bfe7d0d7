WITH {cleaned_tables}
SELECT order_year, order_month, count(*) AS total_orders FROM clean_orders GROUP BY ALL
