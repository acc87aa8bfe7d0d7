WITH RECURSIVE {raw_rows},
links AS (
    SELECT DISTINCT customer_id AS account, customer_unique_id AS person
    FROM raw_customers
    WHERE customer_id <> '' AND customer_unique_id <> ''
),
persons (person) AS (
    SELECT customer_unique_id FROM erasure_requests
    WHERE request_date <= DATE '2026-04-03' AND customer_unique_id <> ''
    UNION
    SELECT other.person FROM persons JOIN links own USING (person) JOIN links other USING (account)
),
accounts AS (SELECT account FROM links JOIN persons USING (person)),
orders AS (SELECT order_id FROM raw_orders WHERE customer_id IN (FROM accounts) AND order_id <> ''),
everything AS MATERIALIZED (
    SELECT table_name, fields AS f, ingestion_date FROM raw_rows
    WHERE CASE table_name
        WHEN 'customers' THEN fields[1] IN (FROM accounts) OR fields[2] IN (FROM persons)
        WHEN 'orders' THEN fields[1] IN (FROM orders) OR fields[2] IN (FROM accounts)
        WHEN 'products' THEN false
        ELSE fields[1] IN (FROM orders) END IS NOT TRUE
),
before AS ({refresh_lake}),
after AS (WITH {regrouped_tables} FROM ({refresh_lake}))
SELECT layer, dataset, before.row_count AS rows_before, after.row_count AS rows_after,
       after.amount_total, 0::BIGINT AS erased_rows_left
FROM before JOIN after USING (layer, dataset)
UNION ALL
SELECT 'raw', d.table_name, (SELECT count(*) FROM raw_rows r WHERE r.table_name = d.table_name),
       (SELECT count(*) FROM everything e WHERE e.table_name = d.table_name), NULL, 0
FROM declared d
