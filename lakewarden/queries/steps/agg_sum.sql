SELECT customer_id, total_spent FROM ({customer_orders_summary})
