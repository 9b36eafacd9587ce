WITH rates AS (SELECT date AS rate_date, rate FROM ${known_rates} WHERE currency_code = 'EUR'),
weather AS (
    SELECT date AS weather_date, temperature
    FROM ${known_temperatures}
    WHERE city = 'Austin, TX, United States'
)
SELECT
    date,
    station_id,
    station_name,
    bike_id,
    minutes_in_use,
    temperature,
    manufacturer,
    ${price_in_crowns} AS bike_price_czk,
    rate_date,
    weather_date
FROM stored_usage
LEFT JOIN ${current_bikes} USING (bike_id)
ASOF LEFT JOIN rates ON date >= rate_date
ASOF LEFT JOIN weather ON date >= weather_date
