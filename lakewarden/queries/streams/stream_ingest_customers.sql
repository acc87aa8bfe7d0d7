{clean_customers}
