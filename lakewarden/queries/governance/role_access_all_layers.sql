WITH {given_columns}
SELECT principal, layer, table_name, count(name) > 0 AS allowed,
       string_agg(name, ',' ORDER BY name) AS visible_columns,
       max(size) FILTER (name IS NOT NULL) AS row_count
FROM (SELECT DISTINCT principal FROM access_grants)
CROSS JOIN tables
LEFT JOIN given USING (principal, layer, table_name)
GROUP BY principal, layer, table_name
