WITH last_lines AS (
    SELECT fetch_id, currency_code, max(line_no) AS line_no FROM ${quote_lines} GROUP BY ALL
),
observed AS (
    SELECT * FROM ${scan_quoted_csv}
    WHERE city IS NOT NULL AND date IN ${feed_days}
    QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY fetch_id DESC, record_no DESC) = 1
),
numbered AS (
    SELECT 'load_rates' AS load_name, *,
        row_number() OVER (PARTITION BY date ORDER BY fetch_id, line_no) AS place
    FROM ${staged_rates} JOIN last_lines USING (fetch_id, currency_code)
    UNION ALL BY NAME
    SELECT 'load_weather' AS load_name, *, row_number() OVER (ORDER BY fetch_id, record_no) AS place
    FROM observed
    UNION ALL BY NAME
    SELECT 'load_usage' AS load_name, *, row_number() OVER (
        ORDER BY date, station_name NULLS FIRST, bike_id NULLS FIRST, station_id
    ) AS place
    FROM ${daily_usage}
)
SELECT
    load_name, place::INTEGER AS position, date, currency_code, rate, city, temperature,
    conditions, description, station_id, station_name, bike_id, minutes_in_use
FROM numbered
WHERE place <= if(load_name = 'load_rates', 50, 10)
