WITH issued AS (
    SELECT date, last(sheet_date ORDER BY fetch_id, line_no) AS sheet_date
    FROM ${quote_lines}
    WHERE currency_code = 'EUR'
    GROUP BY date
),
marked AS (
    SELECT date, minutes_in_use, EXISTS (
        FROM ${enriched_usage} AS enriched
        WHERE enriched.date = usage.date AND enriched.bike_id = usage.bike_id
            AND bike_price_czk IS NOT NULL
    ) AS priced
    FROM stored_usage AS usage
    WHERE date IS NOT NULL
)
SELECT
    date,
    count(*) FILTER (priced) AS n_priced,
    coalesce(sum(minutes_in_use) FILTER (priced), 0)::BIGINT AS priced_minutes,
    count(*) FILTER (NOT priced) AS n_unpriced,
    coalesce(sum(minutes_in_use) FILTER (NOT priced), 0)::BIGINT AS unpriced_minutes,
    max(issued.sheet_date) FILTER (priced) AS sheet_date,
    (max(date - issued.sheet_date) FILTER (priced))::INTEGER AS age_days
FROM marked
LEFT JOIN issued USING (date)
GROUP BY date
