WITH flagged AS (
    SELECT
        date,
        minutes_in_use,
        EXISTS (FROM stored_rates WHERE date = usage.date AND currency_code = 'EUR') AS has_rate,
        EXISTS (FROM stored_weather WHERE date = usage.date AND city = 'Austin, TX, United States')
            AS has_weather,
        EXISTS (FROM stored_bikes WHERE bike_id = usage.bike_id) AS has_bike
    FROM stored_usage AS usage
)
SELECT
    date,
    count(*) AS n_rows,
    has_rate,
    has_weather,
    count(*) FILTER (NOT has_bike) AS n_unknown_bike,
    count(*) FILTER (NOT (has_bike AND has_rate AND has_weather)) AS n_lost,
    coalesce(sum(minutes_in_use) FILTER (NOT (has_bike AND has_rate AND has_weather)), 0)::BIGINT
        AS minutes_lost
FROM flagged
GROUP BY date, has_rate, has_weather
