WITH old_lines AS (FROM price_lines WHERE landed_at < ${cut_off}),
new_lines AS (FROM price_lines WHERE landed_at >= ${cut_off}),
old_sheets AS (FROM rate_sheets WHERE fetched_at < ${cut_off}),
new_sheets AS (FROM rate_sheets WHERE fetched_at >= ${cut_off}),
old_docs AS (FROM weather_docs WHERE fetched_at < ${cut_off}),
new_docs AS (FROM weather_docs WHERE fetched_at >= ${cut_off}),
old_trips AS (FROM trips WHERE landed_at < ${cut_off}),
touched_trips AS (
    FROM trips
    WHERE start_time::DATE IN (SELECT start_time::DATE FROM trips WHERE landed_at >= ${cut_off})
),
first_bikes AS (WITH price_lines AS (FROM old_lines) FROM ${load_bikes}),
first_rates AS (WITH rate_sheets AS (FROM old_sheets) FROM ${load_rates}),
first_weather AS (WITH weather_docs AS (FROM old_docs) FROM ${load_weather}),
first_usage AS (WITH trips AS (FROM old_trips) FROM ${load_usage}),
earlier AS (
    WITH stored_bikes AS (FROM first_bikes), stored_rates AS (FROM first_rates),
    stored_weather AS (FROM first_weather), stored_usage AS (FROM first_usage)
    SELECT * FROM ${enriched_usage} QUALIFY ${is_accepted}
),
later AS (
    WITH stored_bikes AS (FROM first_bikes), stored_rates AS (FROM first_rates),
    stored_weather AS (FROM first_weather), stored_usage AS (FROM first_usage),
    price_lines AS (FROM new_lines), rate_sheets AS (FROM new_sheets),
    weather_docs AS (FROM new_docs), trips AS (FROM touched_trips)
    SELECT * EXCLUDE (created_at, updated_at) FROM ${full_refresh}
),
changed AS (SELECT * FROM later ANTI JOIN earlier ON later IS NOT DISTINCT FROM earlier)
SELECT earlier.*, ${first_run} AS created_at, ${first_run} AS updated_at
FROM earlier ANTI JOIN changed USING (date, station_id, bike_id)
UNION ALL
SELECT changed.*, ${first_run}, ${second_run}
FROM changed SEMI JOIN earlier USING (date, station_id, bike_id)
UNION ALL
SELECT changed.*, ${second_run}, ${second_run}
FROM changed ANTI JOIN earlier USING (date, station_id, bike_id)
