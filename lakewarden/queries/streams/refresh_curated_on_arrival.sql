WITH {uploaded_files},
everything AS MATERIALIZED (
    SELECT table_name, fields AS f, ingestion_date FROM raw_rows
    UNION ALL
    SELECT table_name, f, ingestion_date FROM uploaded_lines WHERE conforms
),
stored (dataset, order_year, order_month, counted, amount, latest) AS (
    WITH {regrouped_tables}
    SELECT 'customer_orders_summary', NULL, NULL, total_orders, total_spent, NULL::TIMESTAMP
    FROM ({customer_orders_summary})
    UNION ALL
    SELECT 'order_details_enriched', year(order_purchase_timestamp),
           month(order_purchase_timestamp), NULL, total_price, order_purchase_timestamp
    FROM ({order_details_enriched})
    UNION ALL
    SELECT 'sales_metrics', order_year, order_month, total_orders, total_revenue, NULL
    FROM ({sales_metrics})
    UNION ALL
    SELECT 'customer_data_quality', NULL, NULL, total_records, NULL, NULL
    FROM ({customer_data_quality})
    UNION ALL
    SELECT 'data_freshness', NULL, NULL, NULL, NULL, latest_order_time FROM ({data_freshness})
    UNION ALL
    SELECT 'orders_volume', order_year, order_month, total_orders, NULL, NULL FROM ({orders_volume})
)
SELECT dataset, order_year::INTEGER AS order_year, order_month::INTEGER AS order_month,
       count(*) AS row_count, sum(counted)::BIGINT AS count_total, sum(amount) AS amount_total,
       max(latest) AS latest_time
FROM stored
GROUP BY ALL
