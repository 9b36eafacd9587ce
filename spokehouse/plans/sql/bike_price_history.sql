WITH counted AS (
    FROM ${parsed_price_lines}
    WHERE bike_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY bike_id, file_name)
),
opening AS (
    FROM counted
    WINDOW bike AS (PARTITION BY bike_id ORDER BY file_name)
    QUALIFY row_number() OVER bike = 1
        OR manufacturer IS DISTINCT FROM lag(manufacturer) OVER bike
        OR price_eur IS DISTINCT FROM lag(price_eur) OVER bike
)
SELECT
    bike_id,
    (row_number() OVER versions)::INTEGER AS version_no,
    manufacturer,
    price_eur,
    landed_at AS valid_from,
    lead(landed_at) OVER versions AS valid_to
FROM opening
WINDOW versions AS (PARTITION BY bike_id ORDER BY file_name)
