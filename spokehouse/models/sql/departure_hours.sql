SELECT start_station_id AS station_id, hour(start_time) AS hour
FROM trips
WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
