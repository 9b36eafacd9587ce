WITH touched AS (
    SELECT DISTINCT start_time::DATE AS date, ${second_run} AS run_time
    FROM trips
    WHERE landed_at >= TIMESTAMPTZ '2023-02-01 00:00:00+00'
)
SELECT usage.*, coalesce(run_time, ${first_run}) AS updated_at
FROM ${daily_usage} AS usage
LEFT JOIN touched USING (date)
