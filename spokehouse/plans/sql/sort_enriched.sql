SELECT
    date_trunc('month', date)::DATE AS month,
    rank() OVER (
        PARTITION BY month ORDER BY date NULLS FIRST, station_id NULLS FIRST, bike_id NULLS FIRST
    ) AS position,
    *
FROM ${enriched_usage}
