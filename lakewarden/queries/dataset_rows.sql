-- Every row of the nine undated datasets as comparable text, without load dates, means and sums of
-- money. Such a sum stands beside it.
WITH {cleaned_tables}
SELECT 'customers' AS dataset, to_json(r)::VARCHAR AS content, NULL::DOUBLE AS total
FROM (SELECT * EXCLUDE (ingestion_date) FROM clean_customers) r
UNION ALL
SELECT table_name, content, NULL FROM valid_rows WHERE preference = 1 AND table_name <> 'customers'
UNION ALL
SELECT 'customer_orders_summary', to_json(row(customer_id, total_orders)), total_spent
FROM ({customer_orders_summary})
UNION ALL
SELECT 'order_details_enriched', to_json(r), NULL FROM ({order_details_enriched}) r
UNION ALL
SELECT 'sales_metrics', to_json(row(order_year, order_month, total_orders)), total_revenue
FROM ({sales_metrics})
UNION ALL
SELECT 'orders_volume', to_json(r), NULL FROM ({orders_volume}) r
