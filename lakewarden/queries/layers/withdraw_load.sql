WITH {cleaned_tables},
others AS (
    SELECT * FROM valid_rows WHERE ingestion_date <> DATE '2026-03-11'
    QUALIFY row_number() OVER (PARTITION BY table_name, key_id, key_number ORDER BY preference) = 1
)
SELECT old.table_name, old.key_id, old.key_number,
       CASE WHEN new.content IS NULL THEN 'removed'
            WHEN new.content = old.content THEN 'unchanged' ELSE 'reverted' END AS action,
       new.ingestion_date AS restored_from,
       coalesce(i.price, p.payment_value) AS amount_after
FROM valid_rows old
LEFT JOIN others new ON new.table_name = old.table_name AND new.key_id = old.key_id
                    AND new.key_number IS NOT DISTINCT FROM old.key_number
LEFT JOIN valid_order_items i
       ON new.table_name = 'order_items' AND i.order_id = new.key_id
      AND i.order_item_id IS NOT DISTINCT FROM new.key_number AND i.preference = new.preference
LEFT JOIN valid_payments p
       ON new.table_name = 'payments' AND p.order_id = new.key_id
      AND p.payment_sequential IS NOT DISTINCT FROM new.key_number AND p.preference = new.preference
WHERE old.preference = 1 AND old.ingestion_date = DATE '2026-03-11'
