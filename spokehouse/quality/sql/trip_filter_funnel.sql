SELECT
    date_trunc('month', start_time)::DATE AS month,
    CASE
        WHEN NOT EXISTS (FROM stations WHERE station_id = start_station_id) THEN 'unknown_station'
        WHEN NOT EXISTS (FROM stations WHERE station_id = start_station_id AND status = 'active')
            THEN 'inactive_station'
        WHEN ${end_station} IS DISTINCT FROM start_station_id THEN 'not_round_trip'
        WHEN bike_type IS DISTINCT FROM 'electric' THEN 'not_electric'
        WHEN start_time IS NULL OR year(start_time) < 2021 THEN 'too_early'
        ELSE 'kept'
    END AS outcome,
    count(*) AS n_trips,
    sum(duration_minutes)::BIGINT AS minutes
FROM trips
GROUP BY month, outcome
