WITH split AS (
    SELECT *, regexp_extract(
        line_text, '(?s)^([^,;|]*)[,;|]?([^,;|]*)([,;|]?)(.*)$', ['id', 'maker', 'mark', 'price']
    ) AS part
    FROM price_lines
    WHERE line_no <> 1 AND line_text <> ''
)
SELECT
    file_name,
    line_no,
    landed_at,
    nullif(part.id, '') AS bike_id,
    nullif(part.maker, '') AS manufacturer,
    part.mark = '' AS is_short,
    part.price AS price_text,
    CASE WHEN regexp_full_match(part.price, '-?[0-9]+([.,][0-9]+)?')
        THEN try_cast(replace(part.price, ',', '.') AS DECIMAL(31, 14))
    END AS price_eur
FROM split
