-- The text v as a 32-bit integer, or null.
CASE WHEN regexp_full_match(v, '[[:space:]]*[+-]?\d+[[:space:]]*')
     THEN try_cast(regexp_extract(v, '[+-]?\d+') AS INTEGER) END
