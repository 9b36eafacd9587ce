SELECT
    date,
    'daily_rates.txt?date=' || strftime(date, '%d.%m.%Y') AS request,
    coalesce(body <> '', false) AS answered,
    nullif(body, '') AS body
FROM ${feed_days}
LEFT JOIN rate_sheets ON request_date = date
QUALIFY row_number() OVER (PARTITION BY date ORDER BY fetch_id DESC) = 1
