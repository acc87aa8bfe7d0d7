-- The text v as a UTC time, or null.
CASE WHEN regexp_full_match(v, '[[:space:]]*\d{4}-\d\d-\d\d'
          || '([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00)?)?'
          || '[[:space:]]*')
      AND NOT regexp_matches(v, '^[[:space:]]*0000')
     THEN try_cast(regexp_extract(v, '\d{4}-\d\d-\d\d(.\d\d:\d\d:\d\d(\.\d{1,6})?)?') AS TIMESTAMP)
          - to_minutes(coalesce(
                try_cast(regexp_extract(v, '([+-])\d\d:\d\d[[:space:]]*$', 1) || '1' AS INTEGER)
                * (60 * try_cast(regexp_extract(v, '[+-](\d\d):\d\d[[:space:]]*$', 1) AS INTEGER)
                   + try_cast(regexp_extract(v, '[+-]\d\d:(\d\d)[[:space:]]*$', 1) AS INTEGER)),
                0))
END
