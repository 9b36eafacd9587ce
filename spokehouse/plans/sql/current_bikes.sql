SELECT DISTINCT ON (bike_id) bike_id, manufacturer, price_eur
FROM stored_bikes
WHERE bike_id IS NOT NULL
ORDER BY bike_id, updated_at DESC, price_eur DESC NULLS LAST, manufacturer DESC NULLS LAST
