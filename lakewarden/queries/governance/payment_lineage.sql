WITH {cleaned_tables},
traced AS (
    SELECT ingestion_date, payment_value,
           CASE WHEN preference > 1 THEN 'superseded'
                WHEN order_id IN (SELECT order_id FROM clean_orders) THEN 'published'
                ELSE 'orphaned' END AS fate
    FROM valid_payments
)
SELECT ingestion_date, sum(payment_value) AS valid_amount,
       coalesce(sum(payment_value) FILTER (fate <> 'superseded'), 0) AS processed_amount,
       coalesce(sum(payment_value) FILTER (fate = 'orphaned'), 0) AS orphaned_amount,
       coalesce(sum(payment_value) FILTER (fate = 'published'), 0) AS published_amount
FROM traced
GROUP BY ingestion_date
