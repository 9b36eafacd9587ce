SELECT
    coalesce(old.bike_id, new.bike_id) AS bike_id,
    CASE
        WHEN old.bike_id IS NULL THEN 'insert'
        WHEN new.bike_id IS NULL THEN 'unlisted'
        ELSE 'update'
    END AS change_type,
    old.manufacturer AS old_manufacturer,
    old.price_eur AS old_price_eur,
    new.manufacturer AS new_manufacturer,
    new.price_eur AS new_price_eur
FROM ${current_bikes} AS old
FULL JOIN (FROM ${latest_prices} WHERE bike_id IS NOT NULL) AS new ON old.bike_id = new.bike_id
WHERE change_type <> 'update'
    OR old.manufacturer IS DISTINCT FROM new.manufacturer
    OR old.price_eur IS DISTINCT FROM new.price_eur
