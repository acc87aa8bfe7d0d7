{clean_payments}
