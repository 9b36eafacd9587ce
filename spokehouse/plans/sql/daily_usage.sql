SELECT
    start_time::DATE AS date,
    start_station_id AS station_id,
    start_station_name AS station_name,
    bike_id,
    sum(duration_minutes)::BIGINT AS minutes_in_use
FROM trips
JOIN (SELECT station_id AS start_station_id FROM stations WHERE status = 'active')
    USING (start_station_id)
WHERE bike_type = 'electric'
    AND start_time >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
    AND start_station_id = ${end_station}
GROUP BY ALL
