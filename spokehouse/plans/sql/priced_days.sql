SELECT date, rate, temperature
FROM stored_rates
JOIN stored_weather USING (date)
WHERE currency_code = 'EUR' AND city = 'Austin, TX, United States'
