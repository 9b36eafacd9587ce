SELECT DISTINCT
    start_station_id AS station_id,
    start_time::DATE AS date,
    count(*) OVER (PARTITION BY station_id, date) AS n_trips,
    count(DISTINCT bike_id) OVER (
        PARTITION BY station_id ORDER BY date RANGE INTERVAL 27 DAYS PRECEDING
    ) AS bikes_28d
FROM trips
WHERE start_station_id IS NOT NULL AND start_time IS NOT NULL AND bike_id IS NOT NULL
