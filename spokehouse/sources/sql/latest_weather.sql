SELECT date, city, temperature, fetch_id
FROM ${scan_quoted_csv}
WHERE city IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, date ORDER BY fetch_id DESC, record_no DESC) = 1
