WITH known AS ${known_rates},
calendar AS (
    SELECT
        currency_code,
        unnest(generate_series(min(date), (SELECT max(date) FROM known), INTERVAL 1 DAY))::DATE
            AS day
    FROM known
    GROUP BY currency_code
)
SELECT known.currency_code, day AS date, rate, (day - known.date)::INTEGER AS age_days
FROM calendar
ASOF JOIN known ON known.currency_code = calendar.currency_code AND day >= known.date
