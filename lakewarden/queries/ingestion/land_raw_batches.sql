WITH {raw_rows}
SELECT table_name, ingestion_date, count(*) AS row_count,
       sum(len([f FOR f IN fields IF coalesce(f, '') = '']))::BIGINT AS null_fields,
       sum(list_sum([length(coalesce(f, '')) FOR f IN fields]))::BIGINT AS text_chars
FROM raw_rows
GROUP BY ALL
