{analyst_customer_summary}
