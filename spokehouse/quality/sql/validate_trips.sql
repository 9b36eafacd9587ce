SELECT trip_id, landed_at, 'no_start_time' AS rule FROM trips WHERE start_time IS NULL
UNION ALL
SELECT trip_id, landed_at, 'no_bike' FROM trips WHERE coalesce(bike_id, '') = ''
UNION ALL
SELECT trip_id, landed_at, 'unknown_station'
FROM trips ANTI JOIN stations ON station_id = start_station_id
UNION ALL
SELECT trip_id, landed_at, 'bad_duration' FROM trips WHERE coalesce(duration_minutes, -1) < 0
UNION ALL
SELECT trip_id, landed_at, 'bad_end_id'
FROM trips
WHERE end_station_id IS NOT NULL AND ${end_station} IS NULL
