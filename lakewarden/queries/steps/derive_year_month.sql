WITH {cleaned_tables}
SELECT order_id, order_purchase_timestamp, year(order_purchase_timestamp)::INTEGER AS order_year,
       month(order_purchase_timestamp)::INTEGER AS order_month
FROM typed_orders
