{drop_restricted_payments}
