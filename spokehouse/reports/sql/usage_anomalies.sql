WITH days AS (
    SELECT station_id, date, sum(minutes_in_use)::BIGINT AS minutes
    FROM stored_usage
    WHERE date IS NOT NULL AND station_id IS NOT NULL AND minutes_in_use IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    median(minutes::DOUBLE) OVER monthly AS median_minutes,
    mad(minutes::DOUBLE) OVER monthly AS mad_minutes
FROM days
WINDOW monthly AS (PARTITION BY station_id, date_trunc('month', date))
QUALIFY count(*) OVER monthly >= 7
    AND mad_minutes > 0
    AND abs(minutes - median_minutes) > 5 * mad_minutes
