SELECT DISTINCT ON (trip_id) *
FROM trips
ORDER BY
    trip_id,
    landed_at DESC,
    start_time DESC NULLS LAST,
    start_station_id DESC NULLS LAST,
    start_station_name DESC NULLS LAST,
    end_station_id DESC NULLS LAST,
    bike_id DESC NULLS LAST,
    bike_type DESC NULLS LAST,
    duration_minutes DESC NULLS LAST,
    rider_type DESC NULLS LAST
