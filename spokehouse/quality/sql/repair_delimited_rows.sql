SELECT
    file_name,
    line_no,
    bike_id,
    manufacturer,
    price_eur,
    CASE
        WHEN is_short THEN 'short_row'
        WHEN price_eur IS NULL THEN 'bad_number'
        WHEN price_eur NOT BETWEEN 100 AND 1000 THEN 'out_of_range'
        WHEN price_text LIKE '%,%' THEN 'repaired'
        ELSE 'ok'
    END AS status
FROM ${parsed_price_lines}
