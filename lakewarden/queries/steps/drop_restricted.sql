SELECT * EXCLUDE (payment_value) FROM ({clean_payments})
