SELECT
    file_name,
    line_no,
    nullif(parts[1], '') AS bike_id,
    nullif(parts[2], '') AS manufacturer,
    nullif(parts[3], '') AS price_text,
    len(parts)::INTEGER AS n_fields
FROM (SELECT *, string_split(translate(line_text, ';|', ',,'), ',') AS parts FROM price_lines)
WHERE line_no <> 1 AND line_text <> ''
