WITH {cleaned_tables}
SELECT ingestion_date, count(*) AS raw_rows,
       count(*) FILTER (order_id IS NULL OR product_id IS NULL) AS missing_id_rows,
       count(*) FILTER (order_id IS NOT NULL AND product_id IS NOT NULL
                        AND (price >= 0 AND freight_value >= 0) IS NOT TRUE) AS bad_amount_rows,
       (missing_id_rows + bad_amount_rows) / count(*) AS rejected_share,
       20 * (missing_id_rows + bad_amount_rows) > count(*) AS alert
FROM typed_order_items
GROUP BY ingestion_date
