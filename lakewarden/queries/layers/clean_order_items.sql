WITH {cleaned_tables}
SELECT * FROM clean_order_items
