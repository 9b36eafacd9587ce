SELECT date, city, if(fetch_id IS NULL, old.temperature, new.temperature) AS temperature, fetch_id
FROM stored_weather AS old
FULL JOIN ${latest_weather} AS new USING (date, city)
