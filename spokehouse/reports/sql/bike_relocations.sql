SELECT
    trip_id,
    bike_id,
    start_time,
    lag(trip_id) OVER bike AS previous_trip_id,
    lag(${end_station}) OVER bike AS from_station_id,
    start_station_id AS to_station_id
FROM ${dedup_trips}
WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
WINDOW bike AS (PARTITION BY bike_id ORDER BY start_time, trip_id)
QUALIFY from_station_id <> to_station_id
