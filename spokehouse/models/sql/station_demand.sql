SELECT start_station_id AS station_id, start_time::DATE AS date, count(*) AS n_trips
FROM trips
WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
