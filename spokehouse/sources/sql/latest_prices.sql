SELECT bike_id, manufacturer, price_eur, file_name, line_no
FROM ${parsed_price_lines}
QUALIFY row_number() OVER (PARTITION BY bike_id ORDER BY file_name DESC, line_no DESC) = 1
