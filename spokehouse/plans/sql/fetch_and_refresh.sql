WITH sheets AS (
    SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY fetch_id DESC) AS attempt
    FROM rate_sheets
    WHERE request_date IN ${feed_days}
),
fetched_sheets AS (
    SELECT DISTINCT ON (request_date) * FROM sheets
    WHERE attempt <= 3 AND fetch_id IN (SELECT fetch_id FROM ${quote_lines})
    ORDER BY request_date, attempt
),
asked AS (
    SELECT *, row_number() OVER (ORDER BY fetch_id DESC) AS attempt
    FROM weather_docs
    WHERE place = 'Austin' AND start_date = DATE '2022-12-20' AND end_date = DATE '2023-02-03'
),
fetched_docs AS (
    SELECT * FROM asked
    WHERE attempt <= 3 AND fetch_id IN (SELECT fetch_id FROM ${scan_quoted_csv})
    ORDER BY attempt
    LIMIT 1
),
curated AS (
    WITH rate_sheets AS (FROM fetched_sheets), weather_docs AS (FROM fetched_docs)
    FROM ${full_refresh}
)
SELECT
    curated.*,
    if(date IN ${feed_days}, coalesce(attempt, 3), 0)::INTEGER AS rate_attempts,
    if(date IN ${feed_days}, (SELECT attempt FROM fetched_docs), 0)::INTEGER AS weather_attempts
FROM curated
LEFT JOIN fetched_sheets ON request_date = date
WHERE EXISTS (FROM fetched_sheets) AND EXISTS (FROM fetched_docs)
