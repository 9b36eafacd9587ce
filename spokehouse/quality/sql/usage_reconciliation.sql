WITH old AS (
    SELECT date, station_id, bike_id, sum(minutes_in_use)::BIGINT AS stored_minutes, true AS is_old
    FROM stored_usage
    GROUP BY date, station_id, bike_id
),
new AS (
    SELECT date, station_id, bike_id, sum(minutes_in_use)::BIGINT AS fresh_minutes, true AS is_new
    FROM ${daily_usage}
    GROUP BY date, station_id, bike_id
)
SELECT
    date,
    station_id,
    bike_id,
    CASE WHEN is_old AND is_new THEN 'changed' WHEN is_old THEN 'obsolete' ELSE 'missing' END
        AS finding,
    stored_minutes,
    fresh_minutes
FROM old
FULL JOIN new USING (date, station_id, bike_id)
WHERE NOT ${has_null_key}
    AND (finding <> 'changed' OR stored_minutes IS DISTINCT FROM fresh_minutes)
