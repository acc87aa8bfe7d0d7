-- The text v as a finite double, or null.
CASE WHEN regexp_full_match(v, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
      AND isfinite(try_cast(regexp_extract(v, '[^[:space:]]+') AS DOUBLE))
     THEN try_cast(regexp_extract(v, '[^[:space:]]+') AS DOUBLE) + 0.0 END
