WITH records AS (
    SELECT place, observations.*
    FROM ${scan_quoted_csv} AS observations
    JOIN weather_docs USING (fetch_id)
),
wanted AS (
    SELECT place, unnest((SELECT list(date) FROM ${feed_days})) AS date
    FROM (SELECT DISTINCT place FROM weather_docs)
)
SELECT place, date, fetch_id IS NOT NULL AS delivered, city, temperature, conditions
FROM wanted
LEFT JOIN records USING (place, date)
QUALIFY row_number() OVER (PARTITION BY place, date ORDER BY fetch_id DESC, record_no DESC) = 1
