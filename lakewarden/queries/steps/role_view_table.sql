{sales_metrics}
