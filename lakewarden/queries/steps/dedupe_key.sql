WITH {cleaned_tables}
SELECT * EXCLUDE (preference) FROM valid_products WHERE preference = 1
