-- The sixteen `tables` with their sizes, and each column that the grants have `given` to a role.
{raw_rows},
catalog (dataset, names) AS (VALUES
    ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city',
                   'customer_state']),
    ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp', 'order_year',
                'order_month']),
    ('order_items', ['order_id', 'order_item_id', 'product_id', 'price', 'freight_value']),
    ('products', ['product_id', 'product_category_name']),
    ('payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments',
                  'payment_value']),
    ('customer_orders_summary', ['customer_id', 'total_orders', 'total_spent', 'avg_order_value']),
    ('order_details_enriched', ['order_id', 'customer_id', 'order_purchase_timestamp', 'product_id',
                                'price', 'freight_value', 'product_category_name', 'total_price']),
    ('sales_metrics', ['order_year', 'order_month', 'total_revenue', 'total_orders',
                       'avg_order_value']),
    ('customer_data_quality', ['report_date', 'total_records', 'non_null_customer_id',
                               'null_customer_id']),
    ('data_freshness', ['report_date', 'latest_order_time']),
    ('orders_volume', ['order_year', 'order_month', 'total_orders'])
),
tables (layer, table_name, names, size) AS (
    SELECT layer, dataset, names, row_count FROM ({refresh_lake}) JOIN catalog USING (dataset)
    UNION ALL
    SELECT 'raw', d.table_name, list_append(names, 'ingestion_date'),
           (SELECT count(*) FROM raw_rows r WHERE r.table_name = d.table_name)
    FROM declared d
),
given AS (
    SELECT DISTINCT g.principal, t.layer, t.table_name, t.name
    FROM access_grants g
    JOIN (SELECT layer, table_name, unnest(names) AS name FROM tables) t
      ON g.layer = t.layer AND coalesce(g.table_name, t.table_name) = t.table_name
     AND (g.column_names IS NULL OR list_contains(g.column_names, t.name))
    WHERE list_has_any(g.permissions, ['SELECT', 'ALL'])
)
