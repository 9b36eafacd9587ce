SELECT
    (floor(floor(temperature)::BIGINT / 5) * 5)::BIGINT AS band_from,
    isodow(date) > 5 AS is_weekend,
    count(DISTINCT date) AS n_days,
    count(DISTINCT bike_id) AS n_bikes,
    sum(minutes_in_use)::BIGINT AS minutes,
    sum(minutes_in_use) / count(DISTINCT date) AS minutes_per_day,
    median(minutes_in_use::DOUBLE) AS median_minutes
FROM ${enriched_usage}
WHERE temperature IS NOT NULL AND minutes_in_use IS NOT NULL
GROUP BY band_from, is_weekend
