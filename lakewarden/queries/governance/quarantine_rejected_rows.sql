WITH {raw_rows},
checked (table_name, ids, amounts) AS (VALUES
    ('customers', ['customer_id', 'customer_unique_id'], []),
    ('orders', ['order_id', 'customer_id'], []),
    ('order_items', ['order_id', 'product_id'], ['price', 'freight_value']),
    ('products', ['product_id'], []),
    ('payments', ['order_id'], ['payment_value'])
),
numbered AS (SELECT *, row_number() OVER () AS row_id FROM raw_rows),
checks AS (
    SELECT row_id, table_name, ingestion_date, nullif(fields[1], '') AS record_id, amounts, names,
           unnest(names) AS failed_column, nullif(unnest(fields), '') AS v, ids
    FROM numbered JOIN declared USING (table_name) JOIN checked USING (table_name)
),
judged AS (
    SELECT *, CASE WHEN v IS NULL THEN 'missing'
                   WHEN NOT list_contains(amounts, failed_column) THEN NULL
                   WHEN ({text_as_amount}) IS NULL THEN 'unreadable'
                   WHEN ({text_as_amount}) < 0 THEN 'negative' END AS reason
    FROM checks
    WHERE list_contains(ids || amounts, failed_column)
)
SELECT table_name, ingestion_date, record_id, failed_column, reason, v AS failed_value
FROM judged
WHERE reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY list_position(names, failed_column)) = 1
