WITH rides AS (
    SELECT
        start_station_id AS station_id,
        date_trunc('second', start_time::TIMESTAMP) AS began,
        began + to_minutes(duration_minutes) AS ended
    FROM trips
    WHERE start_time IS NOT NULL AND start_station_id IS NOT NULL AND duration_minutes > 0
),
pieces AS (SELECT *, unnest(range(began::DATE::TIMESTAMP, ended, INTERVAL 1 DAY)) AS day FROM rides)
SELECT
    day::DATE AS date,
    station_id,
    sum(date_diff('second', greatest(began, day), least(ended, day + INTERVAL 1 DAY)))::BIGINT
        AS seconds_in_use,
    count(*) AS n_rides,
    count(*) FILTER (began < day) AS n_carried_over
FROM pieces
GROUP BY ALL
