WITH named AS (
    SELECT
        *,
        count(DISTINCT start_station_name) OVER (PARTITION BY start_station_id, start_time::DATE)
            AS n_names,
        EXISTS (
            FROM stations WHERE station_id = start_station_id AND station_name = start_station_name
        ) AS is_listed
    FROM trips
    WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL AND start_time IS NOT NULL
)
SELECT
    start_station_id AS station_id,
    start_station_name AS station_name,
    min(start_time) AS first_seen,
    max(start_time) AS last_seen,
    count(*) AS n_trips,
    count(DISTINCT start_time::DATE) FILTER (n_names > 1) AS n_shared_days,
    is_listed
FROM named
GROUP BY ALL
