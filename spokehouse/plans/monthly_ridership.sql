-- Trips and minutes per month, bike type and kind of pass, from stations with the given status.
SELECT
    trunc(start_time, 'month') AS month,
    bike_type,
    rider_type,
    count(*) AS n_trips,
    sum(duration_minutes) AS minutes
FROM trips
WHERE start_time >= :since
    AND start_station_id IN (SELECT station_id FROM stations WHERE status = :status)
GROUP BY ALL
