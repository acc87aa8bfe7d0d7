-- Of a wall-clock time that occurs twice, DuckDB takes the later instant. So daylight time, four
-- hours behind UTC, is tried first.
SELECT nullif(order_id, '') AS order_id,
       [CASE WHEN regexp_matches(v, '(Z|[+-]\d\d:\d\d)[[:space:]]*$') THEN {text_as_time}
             ELSE [CASE WHEN (wall + INTERVAL 4 HOUR) AT TIME ZONE 'UTC'
                             AT TIME ZONE 'America/New_York' = wall
                        THEN wall + INTERVAL 4 HOUR
                        ELSE wall AT TIME ZONE 'America/New_York' AT TIME ZONE 'UTC' END
                   FOR wall IN [{text_as_time}]][1] END
        FOR v IN [COLUMNS('^order_.*_(timestamp|at|date)$')]][1],
       ingestion_date
FROM raw_orders
