WITH rates AS (FROM ${known_rates} WHERE rate > 0),
fleet AS (
    SELECT date, bike_id, max(price_eur) AS price_eur
    FROM stored_usage
    JOIN stored_bikes USING (bike_id)
    WHERE price_eur BETWEEN 100 AND 1000
    GROUP BY ALL
),
valued AS (
    SELECT date, count(*) AS n_bikes, sum(${price_in_crowns}) AS value_czk
    FROM fleet
    JOIN rates USING (date)
    WHERE currency_code = 'EUR'
    GROUP BY date
)
SELECT
    date, currency_code, n_bikes, value_czk, value_czk::DOUBLE / rate::DOUBLE AS value_in_currency
FROM valued
JOIN rates USING (date)
