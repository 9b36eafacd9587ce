WITH plausible AS (FROM stored_bikes WHERE price_eur BETWEEN 100 AND 1000),
makers AS (SELECT manufacturer, quantile_disc(price_eur, 0.5) AS usual FROM plausible GROUP BY ALL)
SELECT
    bike_id,
    manufacturer,
    price_eur,
    coalesce(usual, (SELECT quantile_disc(price_eur, 0.5) FROM plausible)) AS proposed_eur,
    if(usual IS NULL, 'fleet', 'maker') AS basis
FROM stored_bikes
LEFT JOIN makers USING (manufacturer)
WHERE price_eur IS NULL OR price_eur NOT BETWEEN 100 AND 1000
