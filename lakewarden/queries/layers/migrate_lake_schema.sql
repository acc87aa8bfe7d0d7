WITH {uploaded_files},
arrived AS MATERIALIZED (
    SELECT table_name, fields AS f, NULL::VARCHAR AS channel, ingestion_date FROM raw_rows
    UNION ALL
    SELECT table_name, f, CASE WHEN NOT conforms THEN f[len(header)] END, ingestion_date
    FROM uploaded_lines JOIN declared USING (table_name)
    WHERE conforms OR header = list_append(names, 'channel')
)
SELECT stage, 'raw' AS layer, table_name, count(ingestion_date) AS row_count,
       count(channel) AS channel_rows, NULL::DOUBLE AS amount_total
FROM (VALUES ('arrived'), ('withdrawn')) stages (stage)
CROSS JOIN declared
LEFT JOIN arrived USING (table_name)
GROUP BY ALL
UNION ALL
SELECT 'arrived', * FROM (WITH in_force AS (FROM arrived) FROM ({datasets_with_channel}))
UNION ALL
SELECT 'withdrawn', * FROM (
    WITH in_force AS (FROM arrived WHERE ingestion_date <> DATE '2026-04-02')
    FROM ({datasets_with_channel})
)
