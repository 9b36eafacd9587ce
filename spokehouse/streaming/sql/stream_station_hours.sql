WITH departures AS (
    SELECT
        start_station_id AS station_id,
        date_trunc('hour', start_time) AS hour_start,
        landed_at > hour_start + INTERVAL 25 HOURS AS late,
        duration_minutes
    FROM trips
    WHERE start_time IS NOT NULL AND start_station_id IS NOT NULL
)
SELECT
    station_id,
    hour_start,
    count(*) FILTER (NOT late) AS n_trips,
    coalesce(sum(duration_minutes) FILTER (NOT late), 0)::BIGINT AS minutes,
    count(*) FILTER (late) AS n_late
FROM departures
GROUP BY ALL
