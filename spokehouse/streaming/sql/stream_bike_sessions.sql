WITH starts AS (
    SELECT
        bike_id,
        start_time,
        count(*) AS n_trips,
        sum(greatest(duration_minutes, 0)) AS minutes,
        start_time + to_minutes(max(greatest(duration_minutes, 0))) AS end_time
    FROM trips
    WHERE bike_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY bike_id, start_time
),
marked AS (
    SELECT *, start_time - INTERVAL 30 MINUTES > max(end_time) OVER (
        PARTITION BY bike_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS opens
    FROM starts
)
SELECT
    bike_id,
    min(start_time) AS session_start,
    max(end_time) AS session_end,
    sum(n_trips)::BIGINT AS n_trips,
    sum(minutes)::BIGINT AS minutes
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY bike_id ORDER BY start_time) AS session_no
    FROM marked
)
GROUP BY bike_id, session_no
