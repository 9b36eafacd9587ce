SELECT
    row_number() OVER (
        ORDER BY date NULLS FIRST, station_name NULLS FIRST, bike_id NULLS FIRST,
            station_id NULLS FIRST, minutes_in_use NULLS FIRST
    ) AS position,
    * EXCLUDE (created_at, updated_at)
FROM stored_usage
