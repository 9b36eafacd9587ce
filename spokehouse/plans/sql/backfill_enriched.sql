WITH stored_bikes AS ${latest_prices},
stored_rates AS ${latest_rates},
stored_weather AS ${latest_weather},
stored_usage AS ${accepted_usage}
SELECT * FROM ${enriched_usage}
