WITH {cleaned_tables}
SELECT * FROM clean_orders
