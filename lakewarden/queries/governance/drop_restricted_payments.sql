WITH {cleaned_tables}
SELECT order_id, payment_sequential, payment_type, payment_installments, customer_id,
       order_purchase_timestamp
FROM clean_payments JOIN clean_orders USING (order_id)
