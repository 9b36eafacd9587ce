WITH totals AS (
    SELECT
        date_trunc('month', date)::DATE AS month,
        station_id,
        bike_id,
        sum(minutes_in_use)::BIGINT AS minutes
    FROM stored_usage
    WHERE NOT ${has_null_key} AND minutes_in_use IS NOT NULL
    GROUP BY ALL
)
SELECT
    month,
    station_id,
    (row_number() OVER (PARTITION BY month, station_id ORDER BY minutes DESC, bike_id))::INTEGER
        AS position,
    bike_id,
    minutes
FROM totals
QUALIFY position <= 3
