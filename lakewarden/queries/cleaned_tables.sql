-- Per entity: typed_ has all raw rows, valid_ those that pass validation, and clean_ the processed
-- table. Among the valid rows of a key, the one with the lowest preference survives.
typed_customers AS (
    SELECT nullif(COLUMNS(* EXCLUDE (ingestion_date)), ''), ingestion_date FROM raw_customers
),
typed_orders AS (
    SELECT nullif(COLUMNS(['order_id', 'customer_id', 'order_status']), ''),
           [{text_as_time} FOR v IN [COLUMNS('^order_.*_(timestamp|at|date)$')]][1],
           ingestion_date
    FROM raw_orders
),
typed_order_items AS (
    SELECT nullif(order_id, '') AS order_id,
           [{text_as_int} FOR v IN [order_item_id]][1] AS order_item_id,
           nullif(COLUMNS(['product_id', 'seller_id']), ''),
           [{text_as_time} FOR v IN [shipping_limit_date]][1] AS shipping_limit_date,
           [{text_as_amount} FOR v IN [COLUMNS(['price', 'freight_value'])]][1],
           ingestion_date
    FROM raw_order_items
),
typed_products AS (
    SELECT nullif(COLUMNS(['product_id', 'product_category_name']), ''),
           [{text_as_int} FOR v IN [COLUMNS('_(lenght|qty|g|cm)$')]][1],
           ingestion_date
    FROM raw_products
),
typed_payments AS (
    SELECT nullif(order_id, '') AS order_id,
           [{text_as_int} FOR v IN [payment_sequential]][1] AS payment_sequential,
           nullif(payment_type, '') AS payment_type,
           [{text_as_int} FOR v IN [payment_installments]][1] AS payment_installments,
           [{text_as_amount} FOR v IN [payment_value]][1] AS payment_value,
           ingestion_date
    FROM raw_payments
),
valid_customers AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY ingestion_date DESC, customer_unique_id, customer_zip_code_prefix NULLS LAST,
                 customer_city NULLS LAST, customer_state NULLS LAST) AS preference
    FROM typed_customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
),
valid_orders AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY ingestion_date DESC, customer_id, order_status NULLS LAST,
                 order_purchase_timestamp NULLS LAST, order_approved_at NULLS LAST,
                 order_delivered_carrier_date NULLS LAST, order_delivered_customer_date NULLS LAST,
                 order_estimated_delivery_date NULLS LAST) AS preference
    FROM typed_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
valid_order_items AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY ingestion_date DESC, product_id, seller_id NULLS LAST,
                 shipping_limit_date NULLS LAST, price, freight_value) AS preference
    FROM typed_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND price >= 0 AND freight_value >= 0
),
valid_products AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id
        ORDER BY ingestion_date DESC, product_category_name NULLS LAST,
                 product_name_lenght NULLS LAST, product_description_lenght NULLS LAST,
                 product_photos_qty NULLS LAST, product_weight_g NULLS LAST,
                 product_length_cm NULLS LAST, product_height_cm NULLS LAST,
                 product_width_cm NULLS LAST) AS preference
    FROM typed_products
    WHERE product_id IS NOT NULL
),
valid_payments AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, payment_sequential
        ORDER BY ingestion_date DESC, payment_type NULLS LAST, payment_installments NULLS LAST,
                 payment_value) AS preference
    FROM typed_payments
    WHERE order_id IS NOT NULL AND payment_value >= 0
),
clean_customers AS (
    SELECT customer_id, customer_unique_id,
           left(customer_zip_code_prefix, 2) AS customer_zip_code_prefix,
           'REDACTED' AS customer_city, customer_state, DATE '2026-04-03' AS ingestion_date
    FROM valid_customers WHERE preference = 1
),
clean_orders AS (
    SELECT * EXCLUDE (preference),
           year(order_purchase_timestamp)::INTEGER AS order_year,
           month(order_purchase_timestamp)::INTEGER AS order_month
    FROM valid_orders WHERE preference = 1
),
clean_order_items AS (
    SELECT * EXCLUDE (preference) REPLACE (DATE '2026-04-03' AS ingestion_date)
    FROM valid_order_items WHERE preference = 1
),
clean_products AS (
    SELECT * EXCLUDE (preference) REPLACE (DATE '2026-04-03' AS ingestion_date)
    FROM valid_products WHERE preference = 1
),
clean_payments AS (
    SELECT * EXCLUDE (preference) REPLACE (DATE '2026-04-03' AS ingestion_date)
    FROM valid_payments WHERE preference = 1
),
-- The five entities side by side: a row's key and its typed file columns, as comparable text.
valid_rows AS (
    SELECT 'customers' AS table_name, customer_id AS key_id, NULL::INTEGER AS key_number,
           to_json(row(*COLUMNS(* EXCLUDE (ingestion_date, preference))))::VARCHAR AS content,
           ingestion_date, preference
    FROM valid_customers
    UNION ALL
    SELECT 'orders', order_id, NULL, to_json(row(*COLUMNS(* EXCLUDE (ingestion_date, preference)))),
           ingestion_date, preference
    FROM valid_orders
    UNION ALL
    SELECT 'order_items', order_id, order_item_id,
           to_json(row(*COLUMNS(* EXCLUDE (ingestion_date, preference)))),
           ingestion_date, preference
    FROM valid_order_items
    UNION ALL
    SELECT 'products', product_id, NULL,
           to_json(row(*COLUMNS(* EXCLUDE (ingestion_date, preference)))),
           ingestion_date, preference
    FROM valid_products
    UNION ALL
    SELECT 'payments', order_id, payment_sequential,
           to_json(row(*COLUMNS(* EXCLUDE (ingestion_date, preference)))),
           ingestion_date, preference
    FROM valid_payments
),
{raw_rows}
