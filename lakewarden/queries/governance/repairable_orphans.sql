WITH parents AS (
    SELECT 'customers' AS parent_table, customer_id AS id FROM ({clean_customers})
    UNION ALL SELECT 'orders', order_id FROM ({clean_orders})
    UNION ALL SELECT 'products', product_id FROM ({clean_products})
)
SELECT child_table, parent_table, missing_id, child_rows, min(id) AS suggested_id
FROM ({orphan_references}) JOIN parents USING (parent_table)
WHERE lower(regexp_replace(id, '^ +| +$', '', 'g'))
    = lower(regexp_replace(missing_id, '^ +| +$', '', 'g'))
GROUP BY child_table, parent_table, missing_id, child_rows
HAVING count(*) = 1
