-- The days that fetch_live_feeds must ask for: rates under a null place, weather under its own.
SELECT NULL AS place, date
FROM ${feed_days}
ANTI JOIN (FROM ${known_rates} WHERE currency_code = 'EUR') USING (date)
UNION ALL
SELECT split_part(city, ',', 1), date
FROM (
    SELECT city, unnest((SELECT list(date) FROM ${feed_days})) AS date
    FROM (SELECT city FROM stored_weather UNION SELECT 'Austin, TX, United States')
    WHERE city IS NOT NULL
    EXCEPT
    SELECT city, date FROM ${known_temperatures}
)
