WITH {successful_runs},
sources AS (
    SELECT dataset, unnest(tables) AS table_name
    FROM (VALUES ('customer_orders_summary', ['customers', 'orders', 'payments']),
                 ('order_details_enriched', ['orders', 'order_items', 'products', 'payments']),
                 ('sales_metrics', ['orders', 'payments'])) AS built_from(dataset, tables)
),
rebuilds AS (
    SELECT dataset, table_name, ended_at AS stale_since
    FROM sources JOIN successful_runs ON job_name = replace(table_name, '_', '-') || '-etl'
),
waits AS (
    SELECT dataset, table_name, stale_since,
           (epoch_us(ended_at) - epoch_us(stale_since)) / 1e6 AS wait
    FROM rebuilds ASOF LEFT JOIN timed_runs ON dataset = job_name AND stale_since <= started_at
)
SELECT dataset, table_name, stale_since::DATE AS day, count(*) AS rebuilds,
       count(*) FILTER (wait IS NULL) AS still_waiting,
       avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds
FROM waits
GROUP BY ALL
