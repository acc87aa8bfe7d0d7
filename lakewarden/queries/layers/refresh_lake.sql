WITH {cleaned_tables}
SELECT 'customers' AS dataset, 'processed' AS layer, count(*) AS row_count,
       NULL::DOUBLE AS amount_total
FROM clean_customers
UNION ALL SELECT 'orders', 'processed', count(*), NULL FROM clean_orders
UNION ALL SELECT 'order_items', 'processed', count(*), sum(price) FROM clean_order_items
UNION ALL SELECT 'products', 'processed', count(*), NULL FROM clean_products
UNION ALL SELECT 'payments', 'processed', count(*), sum(payment_value) FROM clean_payments
UNION ALL SELECT 'customer_orders_summary', 'curated', count(*), sum(total_spent)
          FROM ({customer_orders_summary})
UNION ALL SELECT 'order_details_enriched', 'curated', count(*), sum(total_price)
          FROM ({order_details_enriched})
UNION ALL SELECT 'sales_metrics', 'curated', count(*), sum(total_revenue) FROM ({sales_metrics})
UNION ALL SELECT 'customer_data_quality', 'reporting', 1, NULL
UNION ALL SELECT 'data_freshness', 'reporting', 1, NULL
UNION ALL SELECT 'orders_volume', 'reporting', count(*), NULL FROM ({orders_volume})
