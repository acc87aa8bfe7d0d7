SELECT latest_order_time FROM ({data_freshness})
