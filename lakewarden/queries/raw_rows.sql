-- The declared file columns per table, and every raw row as a list of its file values.
declared (table_name, step, names) AS (VALUES
    ('customers', 1, ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix',
                      'customer_city', 'customer_state']),
    ('products', 2, ['product_id', 'product_category_name', 'product_name_lenght',
                     'product_description_lenght', 'product_photos_qty', 'product_weight_g',
                     'product_length_cm', 'product_height_cm', 'product_width_cm']),
    ('orders', 3, ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                   'order_approved_at', 'order_delivered_carrier_date',
                   'order_delivered_customer_date', 'order_estimated_delivery_date']),
    ('order_items', 4, ['order_id', 'order_item_id', 'product_id', 'seller_id',
                        'shipping_limit_date', 'price', 'freight_value']),
    ('payments', 5, ['order_id', 'payment_sequential', 'payment_type', 'payment_installments',
                     'payment_value'])
),
raw_rows AS (
    SELECT 'customers' AS table_name, list_value(*COLUMNS(* EXCLUDE (ingestion_date))) AS fields,
           ingestion_date
    FROM raw_customers
    UNION ALL
    SELECT 'products', list_value(*COLUMNS(* EXCLUDE (ingestion_date))), ingestion_date
    FROM raw_products
    UNION ALL
    SELECT 'orders', list_value(*COLUMNS(* EXCLUDE (ingestion_date))), ingestion_date
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', list_value(*COLUMNS(* EXCLUDE (ingestion_date))), ingestion_date
    FROM raw_order_items
    UNION ALL
    SELECT 'payments', list_value(*COLUMNS(* EXCLUDE (ingestion_date))), ingestion_date
    FROM raw_payments
),
raw_values AS (
    SELECT table_name, ingestion_date, unnest(names) AS column_name,
           nullif(unnest(fields), '') AS v
    FROM raw_rows JOIN declared USING (table_name)
)
