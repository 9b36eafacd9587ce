SELECT
    station_id,
    count(*) AS n_rows,
    regr_slope(minutes_in_use, temperature) AS slope,
    regr_intercept(minutes_in_use, temperature) AS intercept,
    regr_r2(minutes_in_use, temperature) AS r_squared
FROM ${enriched_usage}
WHERE station_id IS NOT NULL AND temperature IS NOT NULL AND minutes_in_use IS NOT NULL
GROUP BY station_id
HAVING n_rows >= 10 AND count(DISTINCT temperature) > 1 AND count(DISTINCT minutes_in_use) > 1
