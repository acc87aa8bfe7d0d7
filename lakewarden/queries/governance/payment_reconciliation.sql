WITH {cleaned_tables},
totals AS (
    SELECT order_id,
           (SELECT sum(price + freight_value) FROM clean_order_items i
            WHERE i.order_id = o.order_id) AS items_total,
           (SELECT sum(payment_value) FROM clean_payments p WHERE p.order_id = o.order_id)
               AS paid_total
    FROM clean_orders o
)
SELECT *, CASE WHEN items_total IS NULL THEN 'no_items'
               WHEN paid_total IS NULL THEN 'unpaid'
               WHEN abs(paid_total - items_total) < 0.005 THEN 'matched'
               WHEN paid_total < items_total THEN 'underpaid'
               ELSE 'overpaid' END AS status
FROM totals
