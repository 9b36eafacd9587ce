SELECT * REPLACE (min(created_at) OVER (PARTITION BY date, station_id, bike_id) AS created_at)
FROM stored_usage
QUALIFY row_number() OVER (
    PARTITION BY date, station_id, bike_id
    ORDER BY updated_at DESC, stored_usage.created_at DESC, minutes_in_use DESC NULLS LAST,
        station_name DESC NULLS LAST
) = 1
