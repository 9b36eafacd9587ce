SELECT * FROM ${latest_rates}
