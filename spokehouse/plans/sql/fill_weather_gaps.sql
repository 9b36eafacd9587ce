-- Temperatures are interpolated as whole billionths of a degree.
WITH known AS (
    SELECT *, replace(temperature::VARCHAR, '.', '')::HUGEINT AS nanos FROM ${known_temperatures}
),
calendar AS (
    SELECT city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
    FROM known
    GROUP BY city
),
bracketed AS (
    SELECT
        calendar.city,
        day,
        early.temperature,
        late.date - early.date AS span,
        early.nanos * (late.date - day) + late.nanos * (day - early.date) AS weighted
    FROM calendar
    ASOF JOIN known AS early ON early.city = calendar.city AND day >= early.date
    ASOF JOIN known AS late ON late.city = calendar.city AND day <= late.date
)
SELECT
    city,
    day AS date,
    CASE WHEN span = 0 THEN temperature ELSE (
        (sign(weighted) * ((abs(weighted) // span + 5000000) // 10000000))::DECIMAL(34, 0) * 0.01
    )::DECIMAL(38, 9) END AS temperature,
    span > 0 AS estimated
FROM bracketed
