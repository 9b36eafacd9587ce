WITH calendar AS (
    SELECT station_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM stored_usage
    WHERE station_id IS NOT NULL
    GROUP BY station_id
),
days AS (
    SELECT station_id, date, coalesce(sum(minutes_in_use), 0)::BIGINT AS minutes
    FROM calendar
    LEFT JOIN stored_usage USING (station_id, date)
    GROUP BY ALL
)
SELECT
    *,
    (sum(minutes) OVER (station RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS minutes_7d,
    (sum(minutes) OVER station)::BIGINT AS minutes_to_date
FROM days
WINDOW station AS (PARTITION BY station_id ORDER BY date)
