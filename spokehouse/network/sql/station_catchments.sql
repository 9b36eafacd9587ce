WITH RECURSIVE routes AS (FROM ${station_flows} WHERE from_station_id <> to_station_id),
main AS (
    SELECT
        from_station_id AS station_id,
        first(to_station_id ORDER BY n_trips DESC, to_station_id) AS main_destination
    FROM routes
    GROUP BY ALL
),
links (here, there) AS (FROM main UNION SELECT main_destination, station_id FROM main),
connected (station_id, other) AS (
    SELECT DISTINCT id, id FROM (SELECT unnest([from_station_id, to_station_id]) AS id FROM routes)
    UNION
    SELECT station_id, there FROM connected JOIN links ON here = other
)
SELECT station_id, main_destination, min(other) AS catchment_id, count(*) AS n_stations
FROM connected
LEFT JOIN main USING (station_id)
GROUP BY ALL
