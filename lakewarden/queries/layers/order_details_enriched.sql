SELECT lines.* EXCLUDE (order_item_id)
FROM ({order_details_per_item}) lines
LEFT JOIN ({clean_payments}) payments ON payments.order_id = lines.order_id
