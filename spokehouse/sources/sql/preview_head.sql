SELECT
    (row_number() OVER (ORDER BY file_name, line_no))::INTEGER AS position,
    bike_id,
    manufacturer,
    price_eur
FROM ${latest_prices}
ORDER BY position
LIMIT 20
