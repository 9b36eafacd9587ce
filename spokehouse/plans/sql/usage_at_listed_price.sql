SELECT date, station_id, usage.bike_id, minutes_in_use, manufacturer, price_eur, file_name
FROM (SELECT *, row_number() OVER () AS usage_no FROM stored_usage) AS usage
LEFT JOIN ${parsed_price_lines} AS lines
    ON lines.bike_id = usage.bike_id AND landed_at::DATE <= date
QUALIFY row_number() OVER (PARTITION BY usage_no ORDER BY file_name DESC, line_no DESC) = 1
