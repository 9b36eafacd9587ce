SELECT
    trip_id,
    start_station_id = ${end_station} AS is_round_trip,
    year(start_time) < 2023 AS is_training
FROM ${dedup_trips}
WHERE is_round_trip IS NOT NULL AND is_training IS NOT NULL
