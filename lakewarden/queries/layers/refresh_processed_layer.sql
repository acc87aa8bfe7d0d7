WITH {cleaned_tables}
SELECT table_name, step,
       (SELECT count(*) FROM raw_rows r WHERE r.table_name = d.table_name) AS raw_rows,
       (SELECT count(*) FROM valid_rows v WHERE v.table_name = d.table_name AND preference = 1)
           AS processed_rows
FROM declared d
