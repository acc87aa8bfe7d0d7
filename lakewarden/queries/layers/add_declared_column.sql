WITH {uploaded_files},
lines AS (
    SELECT fields AS f, NULL AS channel, ingestion_date
    FROM raw_rows WHERE table_name = 'order_items'
    UNION ALL
    SELECT f, CASE WHEN NOT conforms THEN f[8] END, ingestion_date
    FROM uploaded_lines JOIN declared USING (table_name)
    WHERE table_name = 'order_items' AND (conforms OR header = list_append(names, 'channel'))
),
typed AS (
    SELECT nullif(f[1], '') AS order_id, [{text_as_int} FOR v IN [f[2]]][1] AS order_item_id,
           nullif(f[3], '') AS product_id, nullif(f[4], '') AS seller_id,
           [{text_as_time} FOR v IN [f[5]]][1] AS shipping_limit_date,
           [{text_as_amount} FOR v IN [f[6]]][1] AS price,
           [{text_as_amount} FOR v IN [f[7]]][1] AS freight_value,
           channel, ingestion_date AS loaded
    FROM lines
)
SELECT * EXCLUDE (loaded), DATE '2026-04-03' AS ingestion_date
FROM typed
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0 AND freight_value >= 0
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY loaded DESC, product_id, seller_id NULLS LAST, shipping_limit_date NULLS LAST, price,
             freight_value, channel NULLS LAST) = 1
