SELECT
    CASE grouping(month, manufacturer) WHEN 0 THEN 'maker' WHEN 1 THEN 'month' ELSE 'total' END
        AS grain,
    month,
    manufacturer,
    count(*) AS n_rows,
    count(DISTINCT bike_id) AS n_bikes,
    count(DISTINCT station_id) AS n_stations,
    sum(minutes_in_use)::BIGINT AS minutes
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM ${enriched_usage})
GROUP BY ROLLUP (month, manufacturer)
