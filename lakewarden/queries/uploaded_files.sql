-- Every upload with its table, header and data lines, and every data line as a list of fields.
{raw_rows},
located AS (
    SELECT object_key, content,
           regexp_extract(object_key, '^[^/]+/ingestion_date=(\d{4}-\d\d-\d\d)/[^/]+$', 1) AS day,
           CASE WHEN day NOT LIKE '0000%' THEN try_cast(day AS DATE) END AS ingestion_date,
           [line
            FOR line IN regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
            IF NOT regexp_full_match(line, ' *')] AS lines
    FROM upload_files
),
split AS (
    SELECT *, [
        [CASE WHEN regexp_full_match(field, '(?s)".*"') THEN replace(field[2:-2], '""', '"')
              ELSE field END
         FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]
        FOR line IN lines] AS records
    FROM located
),
files AS (
    SELECT object_key, content, table_name, ingestion_date, names, records[1] AS header,
           records[2:] AS data_lines, coalesce(records[1] = names, false) AS conforms
    FROM split
    LEFT JOIN declared ON table_name = split_part(object_key, '/', 1) AND ingestion_date IS NOT NULL
),
uploaded_lines AS (
    SELECT object_key, table_name, ingestion_date, header, conforms,
           [nullif(field, '') FOR field IN fields] AS f
    FROM (SELECT *, unnest(data_lines) AS fields FROM files WHERE table_name IS NOT NULL)
)
