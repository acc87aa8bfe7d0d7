-- The five raw tables, made of the rows of `everything` in the place of the exported ones.
raw_customers (customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
                    customer_state, ingestion_date) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], ingestion_date
    FROM everything WHERE table_name = 'customers'
),
raw_orders (order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
            order_delivered_carrier_date, order_delivered_customer_date,
            order_estimated_delivery_date, ingestion_date) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], ingestion_date
    FROM everything WHERE table_name = 'orders'
),
raw_order_items (order_id, order_item_id, product_id, seller_id, shipping_limit_date, price,
                 freight_value, ingestion_date) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], ingestion_date
    FROM everything WHERE table_name = 'order_items'
),
raw_products (product_id, product_category_name, product_name_lenght,
              product_description_lenght, product_photos_qty, product_weight_g,
              product_length_cm, product_height_cm, product_width_cm, ingestion_date) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], ingestion_date
    FROM everything WHERE table_name = 'products'
),
raw_payments (order_id, payment_sequential, payment_type, payment_installments, payment_value,
              ingestion_date) AS (
    SELECT f[1], f[2], f[3], f[4], f[5], ingestion_date
    FROM everything WHERE table_name = 'payments'
)
