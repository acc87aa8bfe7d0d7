WITH {raw_rows},
everything AS MATERIALIZED (
    SELECT table_name, ingestion_date, [
        CASE WHEN names[place] IN ('price', 'freight_value', 'payment_value')
             THEN regexp_replace(field, '^([\s\x0B]*[0-9]+),([0-9][0-9]?[\s\x0B]*)$', '\1.\2')
             ELSE field END
        FOR field, place IN fields] AS f
    FROM raw_rows JOIN declared USING (table_name)
),
before AS ({stored_amounts}),
after AS (WITH {regrouped_tables} FROM ({stored_amounts}))
SELECT after.table_name, after.order_id, after.key_number,
       CASE WHEN before.content IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       before.amount AS amount_before, after.amount AS amount_after
FROM after
LEFT JOIN before ON before.table_name = after.table_name AND before.order_id = after.order_id
                AND before.key_number IS NOT DISTINCT FROM after.key_number
WHERE before.content IS DISTINCT FROM after.content
