WITH rides AS (
    FROM ${dedup_trips}
    WHERE bike_type = 'electric' AND start_time IS NOT NULL AND duration_minutes > 0
),
steps AS (
    SELECT start_time AS instant, 1 AS step FROM rides
    UNION ALL
    SELECT start_time + to_minutes(duration_minutes), -1 FROM rides
)
SELECT
    instant::DATE AS date,
    max(under_way)::BIGINT AS peak_rides,
    first(instant ORDER BY under_way DESC, instant) AS peak_at,
    count(*) AS n_started
FROM (SELECT *, sum(step) OVER (ORDER BY instant) AS under_way FROM steps)
WHERE step = 1
GROUP BY ALL
