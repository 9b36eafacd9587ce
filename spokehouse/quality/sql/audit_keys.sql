WITH keyed (table_name, date, station_id, text_key, has_null_key, variant) AS (
    SELECT 'stored_usage', date, station_id, bike_id, ${has_null_key},
        [station_name, minutes_in_use::VARCHAR]
    FROM stored_usage
    UNION ALL
    SELECT 'stored_bikes', NULL, NULL, bike_id, bike_id IS NULL, [manufacturer, price_eur::VARCHAR]
    FROM stored_bikes
    UNION ALL
    SELECT 'stored_rates', date, NULL, currency_code, date IS NULL OR currency_code IS NULL,
        [rate::VARCHAR]
    FROM stored_rates
    UNION ALL
    SELECT 'stored_weather', date, NULL, city, date IS NULL OR city IS NULL, [temperature::VARCHAR]
    FROM stored_weather
)
SELECT * EXCLUDE (variant), count(*) AS n_rows, count(DISTINCT variant) AS n_variants
FROM keyed
GROUP BY table_name, date, station_id, text_key, has_null_key
HAVING n_rows > 1 OR has_null_key
