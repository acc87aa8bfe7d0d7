WITH stored AS (SELECT * EXCLUDE (ingestion_date) FROM ({clean_payments})),
uploaded_payments AS (
    WITH {uploaded_files}
    SELECT f[1] AS order_id, f[2] AS payment_sequential, f[3] AS payment_type,
           f[4] AS payment_installments, f[5] AS payment_value, ingestion_date
    FROM uploaded_lines
    WHERE table_name = 'payments' AND conforms
),
uploaded AS (
    WITH raw_payments AS (FROM uploaded_payments)
    SELECT * EXCLUDE (ingestion_date) FROM ({clean_payments})
)
SELECT u.*,
       CASE WHEN s.order_id IS NULL THEN 'inserted'
            WHEN s.payment_type IS NOT DISTINCT FROM u.payment_type
             AND s.payment_installments IS NOT DISTINCT FROM u.payment_installments
             AND s.payment_value = u.payment_value THEN 'resent'
            ELSE 'updated' END AS action
FROM uploaded u
LEFT JOIN stored s
       ON s.order_id = u.order_id AND s.payment_sequential IS NOT DISTINCT FROM u.payment_sequential
UNION ALL
SELECT s.*, 'kept'
FROM stored s
ANTI JOIN uploaded u
       ON s.order_id = u.order_id AND s.payment_sequential IS NOT DISTINCT FROM u.payment_sequential
