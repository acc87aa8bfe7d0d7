WITH {cleaned_tables}
SELECT * FROM typed_products
