WITH ridden AS (
    SELECT bike_id, count(*) AS n_trips, ${plain_bike_id} AS plain
    FROM trips ANTI JOIN stored_bikes USING (bike_id)
    WHERE bike_id IS NOT NULL
    GROUP BY bike_id
),
known AS (SELECT bike_id AS stored_id, ${plain_bike_id} AS plain FROM stored_bikes)
SELECT bike_id, n_trips, count(DISTINCT stored_id) AS n_candidates, min(stored_id) AS suggested_id
FROM ridden
LEFT JOIN known USING (plain)
GROUP BY ALL
