SELECT order_id, v AS price, {text_as_amount} AS amount
FROM (SELECT order_id, price AS v FROM raw_order_items)
