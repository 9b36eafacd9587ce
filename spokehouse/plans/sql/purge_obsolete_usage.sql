SELECT *
FROM stored_usage AS old
WHERE ${has_null_key} OR date < DATE '2021-01-01' OR EXISTS (
    FROM ${daily_usage} AS new
    WHERE new.date = old.date AND new.station_id = old.station_id AND new.bike_id = old.bike_id
)
