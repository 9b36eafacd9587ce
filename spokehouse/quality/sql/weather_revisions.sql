SELECT
    city,
    date,
    count(*) AS n_records,
    first(temperature ORDER BY fetch_id, record_no) AS first_temperature,
    last(temperature ORDER BY fetch_id, record_no) AS last_temperature,
    max(temperature) - min(temperature) AS spread
FROM ${scan_quoted_csv}
WHERE city IS NOT NULL AND date IS NOT NULL AND temperature IS NOT NULL
GROUP BY city, date
HAVING count(DISTINCT temperature) > 1
