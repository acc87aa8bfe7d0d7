SELECT order_year, order_month, total_orders FROM ({sales_metrics})
