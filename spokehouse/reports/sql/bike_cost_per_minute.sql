WITH bikes AS (
    SELECT bike_id, max(price_eur) AS price_eur
    FROM stored_bikes
    WHERE bike_id IS NOT NULL
    GROUP BY bike_id
)
SELECT
    bike_id,
    price_eur,
    coalesce(sum(duration_minutes), 0)::BIGINT AS minutes,
    count(DISTINCT start_time::DATE) AS n_days,
    max(start_time)::DATE AS last_ridden,
    price_eur::DOUBLE / sum(duration_minutes) AS eur_per_minute
FROM bikes
LEFT JOIN (FROM trips WHERE start_time IS NOT NULL AND duration_minutes > 0) USING (bike_id)
GROUP BY bike_id, price_eur
