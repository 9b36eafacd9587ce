SELECT
    date,
    station_id,
    station_name,
    bike_id,
    minutes_in_use,
    temperature,
    manufacturer,
    ${price_in_crowns} AS bike_price_czk
FROM stored_usage
JOIN stored_bikes USING (bike_id)
JOIN stored_rates USING (date)
JOIN stored_weather USING (date)
WHERE currency_code = 'EUR' AND city = 'Austin, TX, United States'
