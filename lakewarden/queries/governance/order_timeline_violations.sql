WITH {cleaned_tables},
gaps AS (
    SELECT order_id,
           unnest(['approved_before_purchase', 'carrier_before_approval',
                   'delivered_before_carrier']) AS rule,
           unnest([epoch_us(order_purchase_timestamp) - epoch_us(order_approved_at),
                   epoch_us(order_approved_at) - epoch_us(order_delivered_carrier_date),
                   epoch_us(order_delivered_carrier_date)
                   - epoch_us(order_delivered_customer_date)]) / 1e6 AS gap_seconds
    FROM clean_orders
)
SELECT * FROM gaps WHERE gap_seconds > 0
UNION ALL
SELECT order_id, 'no_purchase_time', NULL FROM clean_orders WHERE order_purchase_timestamp IS NULL
UNION ALL
SELECT order_id, 'delivered_without_time', NULL
FROM clean_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
