WITH staged (load_name, rejected, matched) AS (
    SELECT 'load_bikes', false, EXISTS (FROM stored_bikes AS old WHERE old.bike_id = new.bike_id)
    FROM ${latest_prices} AS new
    UNION ALL
    SELECT 'load_rates', false, EXISTS (
        FROM stored_rates AS old WHERE old.date = new.date AND old.currency_code = new.currency_code
    )
    FROM ${staged_rates} AS new
    UNION ALL
    SELECT 'load_weather', false, EXISTS (
        FROM stored_weather AS old WHERE old.date = new.date AND old.city = new.city
    )
    FROM ${staged_weather} AS new
    UNION ALL
    SELECT 'load_usage', NOT ${is_accepted}, EXISTS (
        FROM stored_usage AS old
        WHERE old.date = new.date AND old.station_id = new.station_id AND old.bike_id = new.bike_id
    )
    FROM ${daily_usage} AS new
),
sizes (load_name, n_stored) AS (
    SELECT 'load_bikes', count(*) FROM stored_bikes
    UNION ALL SELECT 'load_rates', count(*) FROM stored_rates
    UNION ALL SELECT 'load_weather', count(*) FROM stored_weather
    UNION ALL SELECT 'load_usage', count(*) FROM stored_usage
)
SELECT
    load_name,
    count(rejected) AS n_staged,
    count(*) FILTER (rejected) AS n_rejected,
    count(*) FILTER (NOT rejected AND matched) AS n_matched,
    count(*) FILTER (NOT rejected AND NOT matched) AS n_new,
    n_stored
FROM sizes
LEFT JOIN staged USING (load_name)
GROUP BY ALL
