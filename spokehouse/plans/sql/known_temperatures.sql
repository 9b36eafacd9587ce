SELECT city, date, max(temperature) AS temperature
FROM stored_weather
WHERE city IS NOT NULL AND date IS NOT NULL AND temperature IS NOT NULL
GROUP BY ALL
