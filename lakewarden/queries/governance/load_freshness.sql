WITH {raw_rows},
loads AS (
    SELECT table_name, ingestion_date, count(*) AS size,
           ingestion_date
           - lag(ingestion_date) OVER (PARTITION BY table_name ORDER BY ingestion_date) AS gap
    FROM raw_rows
    GROUP BY table_name, ingestion_date
)
SELECT table_name, DATE '2026-04-03' AS report_date, count(ingestion_date) AS loads,
       max(ingestion_date) AS latest_load,
       coalesce(arg_max(size, ingestion_date), 0) AS latest_load_rows,
       (DATE '2026-04-03' - max(ingestion_date))::INTEGER AS days_since_load,
       max(gap)::INTEGER AS longest_gap_days
FROM declared LEFT JOIN loads USING (table_name)
GROUP BY table_name
