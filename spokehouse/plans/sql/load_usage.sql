SELECT
    date,
    station_id,
    if(staged, new.station_name, old.station_name) AS station_name,
    bike_id,
    if(staged, new.minutes_in_use, old.minutes_in_use) AS minutes_in_use,
    coalesce(created_at, ${first_run}) AS created_at,
    if(staged, ${first_run}, updated_at) AS updated_at
FROM stored_usage AS old
FULL JOIN ${accepted_usage} AS new USING (date, station_id, bike_id)
