WITH {cleaned_tables}
SELECT * EXCLUDE (preference) FROM valid_order_items WHERE preference = 1
