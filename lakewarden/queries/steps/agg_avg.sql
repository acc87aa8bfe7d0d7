SELECT order_year, order_month, avg_order_value FROM ({sales_metrics})
