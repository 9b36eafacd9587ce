SELECT
    date,
    city,
    if(fetch_id IS NULL, old.temperature, new.temperature) AS temperature,
    coalesce(created_at, ${first_run}) AS created_at,
    if(fetch_id IS NULL, updated_at, ${first_run}) AS updated_at
FROM stored_weather AS old
FULL JOIN ${staged_weather} AS new USING (date, city)
