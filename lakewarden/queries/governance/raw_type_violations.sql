WITH {raw_rows},
kinds AS (
    SELECT *, CASE
        WHEN regexp_matches(column_name, '_(timestamp|at|date)$') THEN 'time'
        WHEN column_name IN ('price', 'freight_value', 'payment_value') THEN 'amount'
        WHEN regexp_matches(column_name, '_(item_id|lenght|qty|g|cm|sequential|installments)$')
        THEN 'int' END AS kind
    FROM raw_values
),
typed AS (
    SELECT *, CASE kind WHEN 'int' THEN {text_as_int}
                        WHEN 'amount' THEN {text_as_amount} END AS number,
           v IS NOT NULL AND number IS NULL AND (kind <> 'time' OR ({text_as_time}) IS NULL) AS bad
    FROM kinds
    WHERE kind IS NOT NULL
)
SELECT table_name, column_name, ingestion_date, count(v) AS filled_values,
       count(*) FILTER (bad) AS unreadable_values, count(*) FILTER (number < 0) AS negative_values,
       min(v) FILTER (bad) AS first_unreadable
FROM typed
GROUP BY ALL
