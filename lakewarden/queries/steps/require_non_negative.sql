WITH {cleaned_tables}
SELECT * FROM typed_order_items WHERE price >= 0 AND freight_value >= 0
