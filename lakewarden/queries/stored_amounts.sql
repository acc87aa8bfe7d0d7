-- The processed items and payments side by side, each with its content as comparable text.
WITH {cleaned_tables}
SELECT 'order_items' AS table_name, order_id, order_item_id AS key_number, price AS amount,
       to_json(clean_order_items) AS content
FROM clean_order_items
UNION ALL
SELECT 'payments', order_id, payment_sequential, payment_value, to_json(clean_payments)
FROM clean_payments
