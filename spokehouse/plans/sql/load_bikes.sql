SELECT
    bike_id,
    if(line_no IS NULL, old.manufacturer, new.manufacturer) AS manufacturer,
    if(line_no IS NULL, old.price_eur, new.price_eur) AS price_eur,
    coalesce(created_at, ${first_run}) AS created_at,
    if(line_no IS NULL, updated_at, ${first_run}) AS updated_at
FROM stored_bikes AS old
FULL JOIN ${latest_prices} AS new USING (bike_id)
