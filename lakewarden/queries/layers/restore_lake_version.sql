WITH {raw_rows},
everything AS MATERIALIZED (
    SELECT table_name, fields AS f, ingestion_date FROM raw_rows
    WHERE ingestion_date < DATE '2026-03-01'
),
before AS ({refresh_lake}),
after AS (WITH {regrouped_tables} FROM ({refresh_lake})),
rows_before AS (SELECT *, count(*) AS copies FROM ({dataset_rows}) GROUP BY ALL),
rows_after AS (
    WITH {regrouped_tables} SELECT *, count(*) AS copies FROM ({dataset_rows}) GROUP BY ALL
),
-- The two dated reports share no row, since the versions have different run dates.
shared AS (
    SELECT dataset, sum(least(b.copies, a.copies))::BIGINT AS copies
    FROM rows_before b JOIN rows_after a USING (dataset, content)
    WHERE b.total IS NOT DISTINCT FROM a.total OR abs(b.total - a.total) < 0.005
    GROUP BY dataset
)
SELECT dataset, layer, before.row_count AS rows_before, after.row_count AS rows_after,
       before.amount_total AS amount_before, after.amount_total AS amount_after,
       before.row_count - coalesce(copies, 0) AS rows_undone,
       after.row_count - coalesce(copies, 0) AS rows_restored
FROM before JOIN after USING (dataset, layer) LEFT JOIN shared USING (dataset)
