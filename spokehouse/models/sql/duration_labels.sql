SELECT
    trip_id,
    duration_minutes,
    coalesce(year(start_time) < 2023 AND duration_minutes > 0, false) AS is_training
FROM ${dedup_trips}
WHERE start_time IS NOT NULL
