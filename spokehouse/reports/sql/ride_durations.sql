SELECT start_station_id AS station_id, bike_type, list(duration_minutes) AS durations
FROM trips
WHERE start_station_id IS NOT NULL AND duration_minutes > 0
GROUP BY ALL
