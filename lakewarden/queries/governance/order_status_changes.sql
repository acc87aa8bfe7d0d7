WITH {cleaned_tables},
picks AS (
    SELECT order_id, ingestion_date, order_status
    FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, ingestion_date ORDER BY preference) = 1
)
SELECT a.order_status AS from_status, b.order_status AS to_status, count(*) AS changes,
       avg(b.ingestion_date - a.ingestion_date) AS avg_days_between_loads,
       coalesce(a.order_status IN ('delivered', 'canceled', 'unavailable')
                AND b.order_status IN ('created', 'approved', 'shipped'), false) AS reopened
FROM picks b ASOF JOIN picks a ON a.order_id = b.order_id AND b.ingestion_date > a.ingestion_date
WHERE a.order_status IS DISTINCT FROM b.order_status
GROUP BY a.order_status, b.order_status
