WITH winners AS ${dedup_trips},
register AS (SELECT DISTINCT station_id, status FROM stations),
variants AS (
    SELECT 'loaded' AS variant, * FROM ${daily_usage}
    UNION ALL
    (WITH trips AS (FROM winners) SELECT 'deduplicated', * FROM ${daily_usage})
    UNION ALL
    (WITH trips AS (FROM winners), stations AS (FROM register) SELECT 'true', * FROM ${daily_usage})
)
SELECT
    date_trunc('month', date)::DATE AS month,
    coalesce(sum(minutes_in_use) FILTER (variant = 'loaded'), 0)::BIGINT AS loaded_minutes,
    coalesce(sum(minutes_in_use) FILTER (variant = 'true'), 0)::BIGINT AS true_minutes,
    loaded_minutes - coalesce(sum(minutes_in_use) FILTER (variant = 'deduplicated'), 0)::BIGINT
        AS resent_minutes,
    loaded_minutes - true_minutes - resent_minutes AS relisted_minutes
FROM variants
GROUP BY month
