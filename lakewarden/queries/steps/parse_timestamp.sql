SELECT order_id, v AS order_purchase_timestamp, {text_as_time} AS purchased_at
FROM (SELECT order_id, order_purchase_timestamp AS v FROM raw_orders)
