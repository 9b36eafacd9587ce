SELECT
    bike_id,
    count(*) AS n_lines,
    count(DISTINCT manufacturer) AS n_makers,
    count(DISTINCT price_eur) AS n_prices,
    first(manufacturer ORDER BY maker_lines DESC, manufacturer) AS usual_maker,
    last(manufacturer ORDER BY file_name, line_no) AS last_maker,
    min(price_eur) AS min_price,
    max(price_eur) AS max_price
FROM (
    SELECT *, count(manufacturer) OVER (PARTITION BY bike_id, manufacturer) AS maker_lines
    FROM ${parsed_price_lines}
)
WHERE bike_id IS NOT NULL
GROUP BY bike_id
HAVING n_makers > 1 OR n_prices > 1
