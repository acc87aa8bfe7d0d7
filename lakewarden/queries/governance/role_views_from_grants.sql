WITH tables (table_name, names, size) AS (
    SELECT 'customer_orders_summary',
           ['customer_id', 'total_orders', 'total_spent', 'avg_order_value'], count(*)
    FROM ({customer_orders_summary})
    UNION ALL
    SELECT 'order_details_enriched',
           ['order_id', 'customer_id', 'order_purchase_timestamp', 'product_id', 'price',
            'freight_value', 'product_category_name', 'total_price'], count(*)
    FROM ({order_details_enriched})
    UNION ALL
    SELECT 'sales_metrics',
           ['order_year', 'order_month', 'total_revenue', 'total_orders', 'avg_order_value'],
           count(*)
    FROM ({sales_metrics})
),
given AS (
    SELECT DISTINCT g.principal, t.table_name, t.name
    FROM access_grants g
    JOIN (SELECT table_name, unnest(names) AS name FROM tables) t
      ON coalesce(g.table_name, t.table_name) = t.table_name
     AND (g.column_names IS NULL OR list_contains(g.column_names, t.name))
    WHERE g.layer = 'curated' AND list_has_any(g.permissions, ['SELECT', 'ALL'])
)
SELECT principal, table_name, count(name) > 0 AS allowed,
       string_agg(name, ',' ORDER BY name) AS visible_columns,
       max(size) FILTER (name IS NOT NULL) AS row_count
FROM (SELECT DISTINCT principal FROM access_grants)
CROSS JOIN tables
LEFT JOIN given USING (principal, table_name)
GROUP BY principal, table_name
