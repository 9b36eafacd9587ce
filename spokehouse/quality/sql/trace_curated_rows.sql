WITH counted AS (
    SELECT
        start_time::DATE AS date,
        start_station_id AS station_id,
        bike_id,
        count(*) AS n_trips,
        max(landed_at) AS last_landed_at
    FROM trips
    WHERE bike_type = 'electric' AND start_station_id = ${end_station}
    GROUP BY ALL
),
merged AS (FROM counted SEMI JOIN ${accepted_usage} USING (date, station_id, bike_id))
SELECT
    date,
    station_id,
    bike_id,
    minutes_in_use,
    curated.temperature,
    bike_price_czk,
    file_name AS price_file,
    line_no AS price_line_no,
    sheet.fetch_id AS rate_fetch_id,
    document.fetch_id AS weather_fetch_id,
    n_trips,
    last_landed_at
FROM ${full_refresh} AS curated
LEFT JOIN ${latest_prices} USING (bike_id)
LEFT JOIN (FROM ${staged_rates} WHERE currency_code = 'EUR') AS sheet USING (date)
LEFT JOIN (FROM ${staged_weather} WHERE city = 'Austin, TX, United States') AS document USING (date)
LEFT JOIN merged USING (date, station_id, bike_id)
WHERE NOT ${has_null_key}
