-- An expression: no other row has this row's wholly non-null usage key.
${has_null_key} OR count(*) OVER (PARTITION BY date, station_id, bike_id) = 1
