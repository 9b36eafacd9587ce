SELECT * FROM ${latest_prices} WHERE bike_id IS NOT NULL
