SELECT
    (landed_at::DATE - start_time::DATE)::INTEGER AS lag_days,
    count(*) AS n_trips,
    count(DISTINCT start_time::DATE) AS n_start_days,
    sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS share_arrived
FROM trips
WHERE start_time IS NOT NULL
GROUP BY lag_days
