FROM {lake_revenue_by_location}
