SELECT
    date_trunc('month', start_time)::DATE AS month,
    bike_type,
    rider_type,
    count(*) AS n_trips,
    sum(duration_minutes)::BIGINT AS minutes
FROM trips
SEMI JOIN stations ON station_id = start_station_id AND status = 'active'
WHERE start_time >= TIMESTAMPTZ '2021-01-01 00:00:00+00'
GROUP BY ALL
