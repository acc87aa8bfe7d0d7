WITH {raw_rows},
binned AS (
    SELECT table_name, column_name, ingestion_date, {text_as_amount} AS amount,
           CASE WHEN amount IS NULL THEN -2 WHEN amount < 0 THEN -1
                ELSE floor(ln(amount + 1) / ln(2)) END AS bin
    FROM raw_values
    WHERE column_name IN ('price', 'freight_value', 'payment_value')
),
counts AS (SELECT column_name, ingestion_date, bin, count(*) AS size FROM binned GROUP BY ALL),
loads AS (
    SELECT table_name, column_name, ingestion_date, count(*) AS raw_rows FROM binned GROUP BY ALL
),
compared AS (
    SELECT l.*, bin, sum(size) FILTER (c.ingestion_date = l.ingestion_date) AS own,
           sum(size) FILTER (c.ingestion_date < l.ingestion_date) AS earlier,
           sum(earlier) OVER (PARTITION BY l.column_name, l.ingestion_date) AS all_earlier
    FROM loads l JOIN counts c ON c.column_name = l.column_name
    GROUP BY l.table_name, l.column_name, l.ingestion_date, raw_rows, bin
)
SELECT table_name, column_name, ingestion_date, raw_rows,
       sum(abs(coalesce(own, 0) / raw_rows - coalesce(earlier, 0) / all_earlier)) / 2 AS distance,
       distance > 0.05 + 1.5 / sqrt(raw_rows) AS drifted
FROM compared
GROUP BY table_name, column_name, ingestion_date, raw_rows
