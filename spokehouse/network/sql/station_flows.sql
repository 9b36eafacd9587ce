SELECT
    start_station_id AS from_station_id,
    ${end_station} AS to_station_id,
    count(*) AS n_trips,
    count(*) FILTER (bike_type = 'electric') AS n_electric,
    sum(duration_minutes)::BIGINT AS minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY from_station_id) AS share_of_origin
FROM trips
WHERE from_station_id IS NOT NULL AND to_station_id IS NOT NULL
GROUP BY from_station_id, to_station_id
