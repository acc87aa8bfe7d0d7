WITH {cleaned_tables}
SELECT * FROM clean_orders
WHERE order_purchase_timestamp >= TIMESTAMP '2025-11-01'
  AND order_purchase_timestamp < TIMESTAMP '2026-02-01'
